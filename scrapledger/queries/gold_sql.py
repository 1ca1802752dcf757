"""The Gold queries in DuckDB SQL."""

from scrapledger.policy import UNDIAGNOSED_NOTE
from scrapledger.queries.silver_sql import typed


def screened_panel_sql(bronze_totals: str) -> str:
    """Return SQL that computes measures and anomaly flags per area and year from Bronze totals."""
    return f"""(
        SELECT *,
               recycling_rate > 100 OR recovery_rate > 100 AS over_ceiling,
               abs(recycling_rate - previous.recycling_rate) > 15
                   OR abs(recovery_rate - previous.recovery_rate) > 15 AS large_swing,
               over_ceiling OR large_swing AS looks_anomalous
        FROM (
            SELECT panel.*, lag(panel) OVER (PARTITION BY geo ORDER BY year) AS previous
            FROM (
                SELECT geo, year,
                       max(value) FILTER (wst_oper = 'RCY_REU' AND unit = 'PC') AS recycling_rate,
                       max(value) FILTER (wst_oper = 'RCV_REU' AND unit = 'PC') AS recovery_rate,
                       max(value) FILTER (wst_oper = 'GEN' AND unit = 'NR') AS vehicles,
                       max(value) FILTER (wst_oper = 'GEN' AND unit = 'T') AS weight_tonnes,
                       list(DISTINCT coalesce(obs_flag, '')) AS flags
                FROM {typed(bronze_totals)} GROUP BY geo, year) AS panel))"""


def gold_sql(bronze_totals: str) -> str:
    """Return SQL that builds the Gold table from the given Bronze totals."""
    return f"""
    SELECT geo, iso_code, country_name, is_member, is_aggregate, year,
           recycling_rate, recovery_rate,
           recycling_rate >= 85 AS target_met_recycling,
           recovery_rate >= 95 AS target_met_recovery,
           target_met_recycling AND target_met_recovery AS target_met,
           try_cast(round(vehicles) AS BIGINT) AS vehicle_count, weight_tonnes,
           'e' IN flags AS any_estimated, 'i' IN flags AS any_imputed,
           'u' IN flags AS any_low_reliability,
           CASE WHEN cause_note IS NOT NULL THEN 'documented'
                WHEN looks_anomalous THEN 'flagged_undiagnosed' END AS anomaly_type,
           CASE anomaly_type WHEN 'documented' THEN cause_note
                WHEN 'flagged_undiagnosed' THEN '{UNDIAGNOSED_NOTE}' END AS anomaly_note
    FROM {screened_panel_sql(bronze_totals)}
    LEFT JOIN countries USING (geo)
    LEFT JOIN (SELECT iso_code, ref_year AS year, cause_note FROM anomaly_notes)
        USING (iso_code, year)"""


def status_sql(gold_query: str) -> str:
    """Return SQL that classifies each row of a Gold query by scope and status."""
    return f"""
    SELECT geo, year, country_name,
           CASE is_aggregate WHEN true THEN 'aggregate' WHEN false THEN 'country' END AS scope,
           recycling_rate, recovery_rate, coalesce(anomaly_type, 'none') AS anomaly_type,
           CASE WHEN anomaly_type = 'documented' THEN 'documented'
                WHEN anomaly_type = 'flagged_undiagnosed' THEN 'undiagnosed'
                WHEN recycling_rate >= 85 THEN 'pass'
                WHEN recycling_rate < 85 THEN 'fail' END AS status
    FROM ({gold_query})"""


GOLD_COUNTRY_YEAR = gold_sql("totals_api")

COUNTRY_ROWS = f"(SELECT * FROM ({GOLD_COUNTRY_YEAR}) WHERE NOT is_aggregate)"

EXTRACT_PUBLISH = f"""
    SELECT * REPLACE (
        nullif(geo, '') AS geo, nullif(iso_code, '') AS iso_code,
        nullif(country_name, '') AS country_name, nullif(anomaly_note, '') AS anomaly_note)
    FROM ({GOLD_COUNTRY_YEAR})"""

ANOMALY_SCREEN = f"""
    SELECT geo, year, recycling_rate, recovery_rate, previous.year AS prev_year,
           previous.recycling_rate AS prev_recycling_rate,
           previous.recovery_rate AS prev_recovery_rate, over_ceiling, large_swing, looks_anomalous
    FROM {screened_panel_sql("totals_api")}"""

STATUS_CLASS = status_sql(GOLD_COUNTRY_YEAR)

GOLD_PROVENANCE = f"""
    SELECT geo, year, measure,
           if(measure = 'vehicle_count', try_cast(round(value) AS BIGINT), value) AS gold_value,
           count(*) OVER figure AS n_candidates,
           obs_value, obs_flag, dataflow, last_update, source_uri, loaded_at
    FROM {typed("totals_api")}
    JOIN (VALUES ('recycling_rate', 'RCY_REU', 'PC'), ('recovery_rate', 'RCV_REU', 'PC'),
                 ('vehicle_count', 'GEN', 'NR'), ('weight_tonnes', 'GEN', 'T')
         ) AS series (measure, wst_oper, unit) USING (wst_oper, unit)
    WHERE value IS NOT NULL
    WINDOW figure AS (PARTITION BY geo, year, measure)
    QUALIFY gold_value IS NOT NULL AND 1 = row_number() OVER (
        figure ORDER BY value DESC, loaded_at DESC, source_uri DESC, dataflow DESC,
                        last_update DESC, obs_flag DESC, obs_value DESC)"""
