"""The Silver queries in DuckDB SQL, and the casting rules shared by the other SQL modules."""

HAS_YEAR = "coalesce(regexp_full_match(time_period, '[0-9]{4}'), false)"

_NUMBER = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def number(text: str) -> str:
    """Return an expression that casts ``text`` to DOUBLE, or NULL if not a finite decimal."""
    is_decimal = f"regexp_full_match({text}, '{_NUMBER}')"
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def union_datasets_sql(route: str) -> str:
    """Return a subquery that unions a route's two Bronze tables and adds a ``dataset`` column."""
    return f"""(
        SELECT 'totals' AS dataset, * FROM totals_{route}
        UNION ALL BY NAME SELECT 'detail' AS dataset, * FROM detail_{route})"""


def typed(relation: str) -> str:
    """Return a subquery that keeps rows with a valid year and adds typed ``year`` and ``value``."""
    return f"""(
        SELECT *, try_cast(time_period AS BIGINT) AS year, {number("obs_value")} AS value
        FROM {relation} WHERE {HAS_YEAR})"""


def _label_join_sql(codelist_id: str, code_column: str, label_column: str) -> str:
    return f"""LEFT JOIN (
        SELECT DISTINCT code AS {code_column}, label AS {label_column}
        FROM code_lists WHERE codelist_id = '{codelist_id}') USING ({code_column})"""


_LOOKUPS = f"""
    LEFT JOIN countries USING (geo)
    {_label_join_sql("WST_OPER", "wst_oper", "operation_label")}
    {_label_join_sql("UNIT", "unit", "unit_label")}
    {_label_join_sql("OBS_FLAG", "obs_flag", "obs_flag_label")}"""


def silver_totals_sql(relation: str, extra_columns: str = "") -> str:
    """Return a query that builds Silver totals from the given Bronze relation."""
    return f"""
    SELECT geo, iso_code, country_name, is_member, is_aggregate, year,
           wst_oper AS operation_code, operation_label, unit AS unit_code, unit_label,
           value AS obs_value,
           obs_flag IS NOT DISTINCT FROM 'e' AS is_estimated,
           obs_flag IS NOT DISTINCT FROM 'i' AS is_imputed,
           obs_flag IS NOT DISTINCT FROM 'u' AS is_low_reliability,
           obs_flag AS obs_flag_raw, obs_flag_label {extra_columns}
    FROM {typed(relation)} {_LOOKUPS}"""


SILVER_TOTALS = silver_totals_sql("totals_api")

SILVER_DETAIL = f"""
    SELECT geo, iso_code, country_name, is_member, is_aggregate, year,
           wst_oper AS operation_code, operation_label, waste AS waste_code, waste_label,
           waste = 'EXP' AS is_export_lens, unit AS unit_code, unit_label,
           value AS obs_value_tonnes,
           obs_flag IS NOT DISTINCT FROM 'e' AS is_estimated,
           obs_flag IS NOT DISTINCT FROM 'i' AS is_imputed,
           obs_flag IS NOT DISTINCT FROM 'u' AS is_low_reliability,
           obs_flag IS NOT DISTINCT FROM 'p' AS is_provisional,
           obs_flag AS obs_flag_raw, obs_flag_label
    FROM {typed("detail_api")} {_LOOKUPS} {_label_join_sql("WASTE", "waste", "waste_label")}"""

CODE_REFERENCE = "SELECT DISTINCT codelist_id, code, label FROM code_lists"

SILVER_BUILD = f"""
    SELECT 'country_reference' AS object_name, 'table' AS object_kind, count(*) AS n_rows,
           5 AS n_columns, count(DISTINCT geo) AS n_geos
    FROM countries
    UNION ALL SELECT 'code_reference', 'view', count(*), 3, NULL FROM ({CODE_REFERENCE})
    UNION ALL
    SELECT 'silver_totals', 'view', count(*), 16, count(DISTINCT geo) FROM ({SILVER_TOTALS})
    UNION ALL
    SELECT 'silver_detail', 'view', count(*), 20, count(DISTINCT geo) FROM ({SILVER_DETAIL})"""

TYPED_OBSERVATIONS = f"""
    SELECT dataset, geo, year, wst_oper AS operation_code, waste AS waste_code,
           unit AS unit_code, value AS obs_value, obs_flag AS obs_flag_raw
    FROM {typed(union_datasets_sql("api"))}"""

REJECTED_OBSERVATIONS = f"""
    SELECT dataset,
           CASE WHEN NOT {HAS_YEAR} THEN 'bad_period'
                WHEN coalesce(trim(obs_value, ' '), '') = '' THEN 'no_value'
                WHEN {number("obs_value")} IS NULL THEN 'bad_value' END AS reason,
           freq, wst_oper, waste, unit, geo, time_period, obs_value, obs_flag, source_uri
    FROM {union_datasets_sql("api")}
    WHERE reason IS NOT NULL"""
