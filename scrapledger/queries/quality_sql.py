"""The exact (non-approximate) data quality and profiling queries in DuckDB SQL."""

from scrapledger.queries.gold_sql import ANOMALY_SCREEN, GOLD_COUNTRY_YEAR
from scrapledger.queries.reconcile_sql import KEYS
from scrapledger.queries.silver_sql import (
    CODE_REFERENCE,
    HAS_YEAR,
    SILVER_DETAIL,
    SILVER_TOTALS,
    union_datasets_sql,
    typed,
)

_BRONZE_KEYS = {
    f"{dataset}_{route}": key
    for dataset, key in KEYS.items()
    for route in ("api", "export")
}
_LOOKUP_KEYS = {
    "code_reference": "codelist_id, code",
    "countries": "geo",
    "anomaly_notes": "iso_code, ref_year",
}

KEY_UNIQUENESS = f"WITH code_reference AS ({CODE_REFERENCE}) " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT row({key})) AS n_keys,
               n_rows = n_keys AS is_unique FROM {table}"""
    for table, key in (_BRONZE_KEYS | _LOOKUP_KEYS).items()
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT dataset || '_{route}' AS table_name, {KEYS["detail"]}, count(*) AS n_rows,
               count(DISTINCT row(obs_value, obs_flag, conf_status)) AS n_variants,
               n_variants > 1 AS is_conflict
        FROM {union_datasets_sql(route)} GROUP BY dataset, {KEYS["detail"]} HAVING n_rows > 1"""
    for route in ("api", "export")
)

_ROW_COUNT_SOURCES = {
    "totals_loads": ("FROM totals_export", "FROM totals_api"),
    "detail_loads": ("FROM detail_export", "FROM detail_api"),
    "totals_silver": (f"FROM totals_api WHERE {HAS_YEAR}", SILVER_TOTALS),
    "detail_silver": (f"FROM detail_api WHERE {HAS_YEAR}", SILVER_DETAIL),
    "gold": (f"SELECT DISTINCT geo, year FROM ({SILVER_TOTALS})", GOLD_COUNTRY_YEAR),
}

ROW_COUNT_PARITY = " UNION ALL ".join(
    f"""SELECT *, n_left = n_right AS same
        FROM (SELECT '{name}' AS check_name, (SELECT count(*) FROM ({left})) AS n_left,
                     (SELECT count(*) FROM ({right})) AS n_right)"""
    for name, (left, right) in _ROW_COUNT_SOURCES.items()
)

NULL_PROFILE = " UNION ALL ".join(
    rf"""SELECT '{table}' AS table_name, column_name, count(cells.name) AS n_rows,
               n_rows - count(cell) AS n_null,
               count(*) FILTER (regexp_full_match(cell, '[ \t\n\v\f\r]*')) AS n_blank,
               n_rows > 0 AND n_null = n_rows AS all_null
        FROM (DESCRIBE {table})
        LEFT JOIN (
            FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
            UNPIVOT INCLUDE NULLS (cell FOR name IN (*))) AS cells ON cells.name = column_name
        GROUP BY column_name""" for table in _BRONZE_KEYS
)

FLAG_PROFILE = f"""
    SELECT dataset, geo, year, count(*) AS n_rows,
           count(*) FILTER (obs_flag = 'e') AS n_estimated,
           count(*) FILTER (obs_flag = 'i') AS n_imputed,
           count(*) FILTER (obs_flag = 'u') AS n_low_reliability,
           count(*) FILTER (obs_flag = 'p') AS n_provisional,
           count(*) FILTER (coalesce(trim(obs_flag, ' '), '') = '') AS n_unflagged,
           n_rows - n_estimated - n_imputed - n_low_reliability - n_provisional - n_unflagged
               AS n_other
    FROM {typed(union_datasets_sql("api"))} GROUP BY dataset, geo, year"""

_NORMALIZED_GEO = "translate(trim(geo, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

UNMAPPED_GEOS = f"""
    SELECT dataset, geo, count(*) AS n_rows,
           min(try_cast(time_period AS BIGINT)) FILTER ({HAS_YEAR}) AS first_year,
           max(try_cast(time_period AS BIGINT)) FILTER ({HAS_YEAR}) AS last_year, suggested_geo
    FROM {union_datasets_sql("api")}
    LEFT JOIN (SELECT {_NORMALIZED_GEO} AS folded, min(geo) AS suggested_geo FROM countries GROUP BY 1)
        ON folded = {_NORMALIZED_GEO}
    WHERE geo NOT IN (SELECT geo FROM countries)
    GROUP BY dataset, geo, suggested_geo"""

UNRESOLVED_LABELS = f"""
    WITH observations AS {union_datasets_sql("api")}
    SELECT dataset, codelist_id, code, count(*) AS n_rows
    FROM (
        SELECT dataset, 'WST_OPER' AS codelist_id, wst_oper AS code FROM observations
        UNION ALL SELECT dataset, 'UNIT', unit FROM observations
        UNION ALL SELECT dataset, 'WASTE', waste FROM observations WHERE dataset = 'detail'
        UNION ALL
        SELECT dataset, 'OBS_FLAG', obs_flag FROM observations WHERE trim(obs_flag, ' ') <> '')
    ANTI JOIN code_lists USING (codelist_id, code)
    GROUP BY ALL"""

LABEL_PARITY = f"""
    WITH exports AS {union_datasets_sql("export")}
    SELECT codelist_id, code, inline_label, label AS resolved_label, count(*) AS n_rows,
           inline_label IS NOT DISTINCT FROM label AS same
    FROM (
        SELECT 'WST_OPER' AS codelist_id, wst_oper AS code,
               waste_management_operations AS inline_label FROM exports
        UNION ALL SELECT 'UNIT', unit, unit_of_measure FROM exports
        UNION ALL SELECT 'WASTE', waste, waste_label FROM exports
        UNION ALL SELECT 'OBS_FLAG', obs_flag, obs_flag_label FROM exports)
    LEFT JOIN ({CODE_REFERENCE}) USING (codelist_id, code)
    WHERE code IS NOT NULL
    GROUP BY codelist_id, code, inline_label, label"""

_RATES = f"""(
    SELECT geo, year, is_aggregate, rate_name, rate
    FROM ({GOLD_COUNTRY_YEAR}) UNPIVOT (rate FOR rate_name IN (recycling_rate, recovery_rate)))"""

CLAIM_CHECK = f"""
    SELECT q.*, rate AS actual_value, quoted_value = rate AS holds
    FROM quoted_figures AS q
    LEFT JOIN {_RATES} AS r ON r.geo = q.geo AND year = ref_year AND r.rate_name = q.rate_name"""

CLAIM_SOURCE_SEARCH = f"""
    SELECT claim_id,
           first(year ORDER BY abs(year - ref_year), year) FILTER (same_area AND same_rate)
               AS other_year,
           count(*) FILTER (same_area AND year = ref_year AND NOT same_rate) > 0 AS is_other_rate,
           count(*) FILTER (is_aggregate AND year = ref_year AND same_rate) AS n_aggregates,
           min(geo) FILTER (is_aggregate AND year = ref_year AND same_rate) AS aggregate_geo
    FROM (
        SELECT claim_id, ref_year, r.*, r.geo = c.geo AS same_area,
               r.rate_name = c.rate_name AS same_rate
        FROM ({CLAIM_CHECK}) AS c LEFT JOIN {_RATES} AS r ON rate = quoted_value
        WHERE NOT holds)
    GROUP BY claim_id"""

NOTE_AUDIT = f"""
    SELECT iso_code, ref_year, count(s.geo) AS n_matched,
           count(*) FILTER (looks_anomalous) AS n_anomalous,
           CASE WHEN count(c.geo) = 0 THEN 'unknown_country' WHEN n_matched = 0 THEN 'no_data'
                WHEN n_anomalous = 0 THEN 'rule_silent' ELSE 'confirmed' END AS finding
    FROM anomaly_notes
    LEFT JOIN countries AS c USING (iso_code)
    LEFT JOIN ({ANOMALY_SCREEN}) AS s ON s.geo = c.geo AND year = ref_year
    GROUP BY iso_code, ref_year"""
