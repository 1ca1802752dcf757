"""The revision queries in DuckDB SQL, as full recomputes rather than incremental updates."""

from scrapledger.queries.gold_sql import STATUS_CLASS, gold_sql, status_sql
from scrapledger.queries.reconcile_sql import SYMMETRIC_DIFFERENCE, KEYS

_KEY = KEYS["totals"]


def latest_pulls_sql(pulls: str) -> str:
    """Return a subquery that selects the rows of each geo's latest pull."""
    return f"(FROM {pulls} QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY geo))"


def _revised_totals_sql(pulls: str) -> str:
    return f"""(
        FROM {latest_pulls_sql(pulls)}
        UNION ALL BY NAME FROM totals_api WHERE geo NOT IN (SELECT geo FROM {pulls}))"""


def _deduplicate_sql(key: str, relation: str) -> str:
    return f"""(
        SELECT *, struct_pack({_KEY}) AS key, struct_pack(obs_value, obs_flag) AS stated
        FROM {relation}
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY obs_value DESC NULLS LAST, obs_flag DESC NULLS LAST) = 1)"""


SNAPSHOT_DIFF = f"""
    WITH aged AS (
        SELECT {_KEY}, obs_value, obs_flag, conf_status,
               dense_rank() OVER (PARTITION BY geo ORDER BY pulled_at DESC) AS age
        FROM totals_pulls),
    earlier AS (SELECT * EXCLUDE (age) FROM aged WHERE age = 2),
    later AS (SELECT * EXCLUDE (age) FROM aged WHERE age = 1 AND geo IN (SELECT geo FROM earlier))
    {SYMMETRIC_DIFFERENCE}"""

REVISION_HISTORY = f"""
    WITH cells AS {_deduplicate_sql(f"{_KEY}, pulled_at", "totals_pulls")},
    changes AS (
        SELECT key, pulled_at, stated
        FROM (SELECT DISTINCT geo, key FROM cells)
        JOIN (SELECT DISTINCT geo, pulled_at FROM cells) USING (geo)
        LEFT JOIN (SELECT key::JSON::VARCHAR AS id, pulled_at AS seen_at, stated FROM cells)
            ON id = key::JSON::VARCHAR AND seen_at = pulled_at
        QUALIFY stated IS DISTINCT FROM lag(stated) OVER (PARTITION BY key ORDER BY pulled_at))
    SELECT key.*, (count(stated) OVER timeline)::INTEGER AS version_no, stated.*,
           pulled_at AS valid_from, lead(pulled_at) OVER timeline AS valid_to
    FROM changes
    WINDOW timeline AS (PARTITION BY key ORDER BY pulled_at)
    QUALIFY stated IS NOT NULL"""

TOTALS_MERGE = f"""
    WITH stored AS {_deduplicate_sql(_KEY, "totals_api")},
    pulled AS {_deduplicate_sql(_KEY, latest_pulls_sql("totals_pulls"))}
    SELECT {_KEY}, obs_value, obs_flag, pulled_at,
           CASE WHEN old IS NULL THEN 'inserted' WHEN old IS DISTINCT FROM stated THEN 'updated'
                ELSE 'unchanged' END AS last_action
    FROM pulled
    LEFT JOIN (SELECT key AS old_key, stated AS old FROM stored) ON key IS NOT DISTINCT FROM old_key
    UNION ALL
    SELECT {_KEY}, obs_value, obs_flag, NULL, 'unchanged'
    FROM stored WHERE geo NOT IN (SELECT geo FROM pulled)"""

GOLD_INCREMENTAL_REFRESH = gold_sql(_revised_totals_sql("totals_pulls"))

GOLD_AS_OF = gold_sql(
    _revised_totals_sql(
        "(FROM totals_pulls WHERE loaded_at <= TIMESTAMPTZ '2025-09-01 00:00:00+00')"
    )
)

REVISION_IMPACT = f"""
    SELECT geo, year,
           CASE WHEN o.geo IS NULL THEN 'added' WHEN n.geo IS NULL THEN 'removed'
                ELSE 'revised' END AS change,
           o.recycling_rate AS old_recycling_rate, n.recycling_rate AS new_recycling_rate,
           o.recovery_rate AS old_recovery_rate, n.recovery_rate AS new_recovery_rate,
           o.status AS old_status, n.status AS new_status
    FROM ({STATUS_CLASS}) AS o
    FULL JOIN ({status_sql(GOLD_INCREMENTAL_REFRESH)}) AS n USING (geo, year)
    WHERE change <> 'revised' OR o.status IS DISTINCT FROM n.status
       OR o.recycling_rate IS DISTINCT FROM n.recycling_rate
       OR o.recovery_rate IS DISTINCT FROM n.recovery_rate"""
