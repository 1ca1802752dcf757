"""The reconciliation queries in DuckDB SQL, which builds every pair that they only count."""

from scrapledger.queries.silver_sql import SILVER_DETAIL, number, typed

KEYS = {
    "totals": "freq, wst_oper, unit, geo, time_period",
    "detail": "freq, wst_oper, waste, unit, geo, time_period",
}


def _align_loads_sql(dataset: str, api_rows: str) -> str:
    return f"""
    SELECT {KEYS[dataset]},
           CASE WHEN in_export AND in_api THEN 'both'
                WHEN in_export THEN 'only_export' ELSE 'only_api' END AS presence,
           e.obs_value AS export_value, a.obs_value AS api_value,
           e.obs_flag AS export_flag, a.obs_flag AS api_flag,
           e.conf_status AS export_conf, a.conf_status AS api_conf
    FROM (SELECT *, true AS in_export FROM {dataset}_export) AS e
    FULL JOIN (SELECT *, true AS in_api FROM {api_rows}) AS a USING ({KEYS[dataset]})"""


def _shift_periods_sql(dataset: str) -> str:
    return f"(SELECT * REPLACE ((year + 1)::VARCHAR AS time_period) FROM {typed(f'{dataset}_api')})"


def _count_mismatches_sql(ours: str, theirs: str) -> str:
    return f"count(*) FILTER (presence = 'both' AND {ours} IS DISTINCT FROM {theirs})"


_DIFF_COUNTS = f"""
    count(*) FILTER (presence = 'only_export') AS only_export,
    count(*) FILTER (presence = 'only_api') AS only_api,
    count(*) FILTER (presence = 'both') AS n_matched,
    {_count_mismatches_sql("export_value", "api_value")} AS value_diff,
    {_count_mismatches_sql("export_flag", "api_flag")} AS flag_diff,
    {_count_mismatches_sql("export_conf", "api_conf")} AS conf_diff,
    {_count_mismatches_sql(number("export_value"), number("api_value"))} AS numeric_diff,
    only_export + only_api + value_diff + flag_diff + conf_diff + numeric_diff AS total_diff"""

KEYED_ALIGN = _align_loads_sql("detail", "detail_api")

DIFF_SUMMARY = " UNION ALL ".join(
    f"SELECT '{dataset}' AS dataset, {_DIFF_COUNTS} FROM ({_align_loads_sql(dataset, f'{dataset}_api')})"
    for dataset in KEYS
)

NEGATIVE_CONTROL = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, {_DIFF_COUNTS}, total_diff > 0 AS fired
        FROM ({_align_loads_sql(dataset, _shift_periods_sql(dataset))})"""
    for dataset in KEYS
)

RECONCILE_BY_COUNTRY = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, geo, {_DIFF_COUNTS}, total_diff = 0 AS is_identical
        FROM ({_align_loads_sql(dataset, f"{dataset}_api")}) GROUP BY geo"""
    for dataset in KEYS
)

_UNIQUENESS = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset,
        (SELECT count(*) = count(DISTINCT row({key})) FROM {dataset}_export) AS export_unique,
        (SELECT count(*) = count(DISTINCT row({key})) FROM {dataset}_api) AS api_unique"""
    for dataset, key in KEYS.items()
)

RECONCILE_LOADS = f"""
    SELECT *, export_unique AND api_unique AND real_total = 0 AND control_total > 0 AS passed
    FROM ({_UNIQUENESS})
    JOIN (SELECT dataset, total_diff AS real_total FROM ({DIFF_SUMMARY})) USING (dataset)
    JOIN (SELECT dataset, total_diff AS control_total FROM ({NEGATIVE_CONTROL})) USING (dataset)"""

# The two-way difference of the relations ``earlier`` and ``later``.
SYMMETRIC_DIFFERENCE = """
    SELECT 'before' AS side, * FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT 'after', * FROM (FROM later EXCEPT FROM earlier)"""

CUTOVER_DIFF = f"""
    WITH earlier AS (
        SELECT geo, year, wst_oper AS operation_code,
               waste_management_operations AS operation_label, waste AS waste_code, waste_label,
               unit AS unit_code, unit_of_measure AS unit_label, value AS obs_value_tonnes,
               obs_flag AS obs_flag_raw, obs_flag_label
        FROM {typed("detail_export")}),
    later AS (
        SELECT geo, year, operation_code, operation_label, waste_code, waste_label, unit_code,
               unit_label, obs_value_tonnes, obs_flag_raw, obs_flag_label
        FROM ({SILVER_DETAIL}))
    {SYMMETRIC_DIFFERENCE}"""

VINTAGE_CHECK = " UNION ALL ".join(
    rf"""SELECT '{dataset}' AS dataset, structure_id, dataflow, last_update,
               CASE WHEN regexp_full_match(last_update, '\d\d/\d\d/\d\d \d\d:\d\d:\d\d')
                    THEN try_strptime(last_update[:6] || '20' || last_update[7:],
                                      '%d/%m/%Y %H:%M:%S') END AS updated_at,
               coalesce(structure_id = dataflow, false) AS same_dataflow
        FROM (SELECT DISTINCT structure_id FROM {dataset}_export)
        FULL JOIN (SELECT DISTINCT dataflow, last_update FROM {dataset}_api)
            ON structure_id = dataflow""" for dataset in KEYS
)
