"""Batch queries in DuckDB SQL that reproduce the final output of the streaming jobs over pulls."""

from scrapledger.queries.gold_sql import gold_sql
from scrapledger.queries.reconcile_sql import KEYS
from scrapledger.queries.revisions_sql import latest_pulls_sql
from scrapledger.queries.silver_sql import HAS_YEAR, number, silver_totals_sql

STREAM_SILVER_TOTALS = silver_totals_sql(
    "(SELECT DISTINCT * EXCLUDE (loaded_at) FROM totals_pulls)",
    extra_columns=", pulled_at",
)

STREAM_ANOMALY_ALERTS = f"""
    SELECT geo, year, pulled_at, recycling_rate, recovery_rate,
           CASE WHEN greatest(recycling_rate, recovery_rate) > 100 THEN 'ceiling' ELSE 'swing' END
               AS reason
    FROM ({gold_sql(latest_pulls_sql("totals_pulls"))})
    JOIN (SELECT geo, max(pulled_at) AS pulled_at FROM totals_pulls GROUP BY geo) USING (geo)
    WHERE anomaly_type = 'flagged_undiagnosed'"""

STREAM_LOAD_MONITOR = f"""
    SELECT make_timestamp(epoch_us(pulled_at))::DATE AS pull_day, count(*) AS n_rows,
           count(DISTINCT row(geo, pulled_at)) AS n_pulls,
           count(*) FILTER (loaded_at > pulled_at + INTERVAL 24 HOURS) AS n_late,
           count(*) FILTER (NOT {HAS_YEAR}) AS n_bad_period,
           count(*) - count({number("obs_value")}) AS n_no_number,
           max(loaded_at) AS last_loaded_at
    FROM totals_pulls GROUP BY pull_day"""

STREAM_RECONCILE = f"""
    SELECT geo, pulled_at, count(*) AS n_rows, count(*) FILTER (statements IS NULL) AS n_new,
           count(*) FILTER (json_array(obs_value, obs_flag, conf_status) IN statements) AS n_same,
           n_rows - n_new - n_same AS n_changed
    FROM totals_pulls
    LEFT JOIN (
        SELECT {KEYS["totals"]}, list(json_array(obs_value, obs_flag, conf_status)) AS statements
        FROM totals_export GROUP BY ALL) USING ({KEYS["totals"]})
    GROUP BY geo, pulled_at"""
