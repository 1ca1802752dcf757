"""The tonnage queries in DuckDB SQL."""

from scrapledger.queries.gold_sql import (
    COUNTRY_ROWS,
    GOLD_COUNTRY_YEAR,
    screened_panel_sql,
)
from scrapledger.queries.silver_sql import typed

OPERATION_CROSSTAB = f"""
    SELECT geo, year, waste AS waste_code,
           sum(value) FILTER (wst_oper = 'GEN') AS gen_tonnes,
           sum(value) FILTER (wst_oper = 'DSP') AS dsp_tonnes,
           sum(value) FILTER (wst_oper = 'RCV') AS rcv_tonnes,
           sum(value) FILTER (wst_oper = 'RCY') AS rcy_tonnes
    FROM {typed("detail_api")}
    WHERE wst_oper IN ('GEN', 'DSP', 'RCV', 'RCY')
    GROUP BY geo, year, waste"""

BALANCE_CHECK = f"""
    SELECT geo, year, waste_code, waste_code = 'EXP' AS is_export_lens,
           gen_tonnes, dsp_tonnes, rcv_tonnes,
           round(gen_tonnes - dsp_tonnes - rcv_tonnes, 6) AS residual, residual = 0 AS balanced
    FROM ({OPERATION_CROSSTAB})"""

EXPORT_SHARE = f"""
    WITH cells AS ({OPERATION_CROSSTAB})
    SELECT geo, country_name, year, e.gen_tonnes AS exported_tonnes, t.gen_tonnes AS total_tonnes,
           CASE WHEN t.gen_tonnes > 0 THEN e.gen_tonnes / t.gen_tonnes END AS gen_share,
           CASE WHEN t.rcv_tonnes > 0 THEN e.rcv_tonnes / t.rcv_tonnes END AS rcv_share,
           CASE WHEN t.rcy_tonnes > 0 THEN e.rcy_tonnes / t.rcy_tonnes END AS rcy_share
    FROM (FROM cells WHERE waste_code = 'EXP') AS e
    LEFT JOIN (FROM cells WHERE waste_code = 'TOTAL') AS t USING (geo, year)
    LEFT JOIN countries USING (geo)"""

DOMESTIC_RECYCLING_RATE = f"""
    SELECT geo, country_name, year, recycling_rate, weight_tonnes,
           rcy_tonnes AS exported_recycled_tonnes,
           recycling_rate - 100 * rcy_tonnes / weight_tonnes AS domestic_rate,
           recycling_rate >= 85 AND round(domestic_rate, 6) < 85 AS relies_on_exports
    FROM {COUNTRY_ROWS} JOIN ({OPERATION_CROSSTAB}) USING (geo, year)
    WHERE waste_code = 'EXP' AND rcy_tonnes IS NOT NULL
      AND recycling_rate IS NOT NULL AND weight_tonnes > 0"""

TOP_WASTE_CATEGORIES = f"""
    SELECT geo, year,
           (row_number() OVER (area ORDER BY round(dsp_tonnes, 6) DESC, waste_code))::INTEGER
               AS position,
           waste_code, dsp_tonnes, dsp_tonnes / sum(dsp_tonnes) OVER area AS disposal_share
    FROM ({OPERATION_CROSSTAB})
    WHERE dsp_tonnes > 0 AND waste_code NOT IN ('TOTAL', 'EXP')
    WINDOW area AS (PARTITION BY geo, year)
    QUALIFY position <= 3"""

RATE_CONSISTENCY = " UNION ALL ".join(
    f"""SELECT geo, year, '{rate}' AS rate_name, {rate} AS published_rate, treated_tonnes,
               CASE WHEN weight_tonnes > 0 THEN 100 * treated_tonnes / weight_tonnes END
                   AS implied_rate,
               abs(round(published_rate - implied_rate, 6)) <= 0.5 AS consistent
        FROM ({GOLD_COUNTRY_YEAR})
        LEFT JOIN (
            SELECT geo, year, max(value) AS treated_tonnes FROM {typed("totals_api")}
            WHERE wst_oper = '{operation}' AND unit = 'T' GROUP BY geo, year) USING (geo, year)
        WHERE {rate} IS NOT NULL"""
    for rate, operation in (("recycling_rate", "RCY_REU"), ("recovery_rate", "RCV_REU"))
)

TOTALS_DETAIL_CONSISTENCY = f"""
    SELECT geo, year, totals_tonnes, detail_tonnes,
           CASE WHEN detail_tonnes IS NULL THEN 'totals_only'
                WHEN totals_tonnes IS NULL THEN 'detail_only'
                WHEN totals_tonnes = detail_tonnes THEN 'agree' ELSE 'differ' END AS finding
    FROM (
        SELECT geo, year, max(value) AS totals_tonnes FROM {typed("totals_api")}
        WHERE wst_oper = 'GEN' AND unit = 'T' GROUP BY geo, year)
    FULL JOIN (
        SELECT geo, year, max(value) AS detail_tonnes FROM {typed("detail_api")}
        WHERE wst_oper = 'GEN' AND waste = 'TOTAL' GROUP BY geo, year) USING (geo, year)
    WHERE coalesce(totals_tonnes, detail_tonnes) IS NOT NULL"""

VEHICLE_WEIGHT_CHECK = f"""
    SELECT *, tonnes_per_vehicle > 0 AND tonnes_per_vehicle
           BETWEEN usual_tonnes_per_vehicle / 1.5 AND usual_tonnes_per_vehicle * 1.5 AS is_plausible
    FROM (
        SELECT geo, year, vehicles AS vehicle_count, weight_tonnes,
               weight_tonnes / vehicles AS tonnes_per_vehicle,
               median(weight_tonnes / vehicles) OVER (PARTITION BY geo) AS usual_tonnes_per_vehicle
        FROM {screened_panel_sql("totals_api")} WHERE vehicles > 0 AND weight_tonnes IS NOT NULL)"""

CATEGORY_ROLLUP = f"""
    WITH RECURSIVE
    listed AS (FROM waste_tree WHERE parent_code IN (SELECT code FROM waste_tree)),
    reach(code, above) AS (
        FROM listed
        UNION SELECT r.code, l.parent_code FROM reach r JOIN listed l ON l.code = above),
    links AS (FROM listed WHERE code NOT IN (SELECT code FROM reach WHERE code = above)),
    reported AS (
        SELECT geo, year, wst_oper, waste AS code, max(value) AS reported_tonnes
        FROM {typed("(FROM detail_api UNION ALL BY NAME FROM detail_nested)")}
        WHERE value IS NOT NULL AND wst_oper IS NOT NULL AND waste IS NOT NULL GROUP BY ALL),
    climb AS (
        SELECT geo, year, wst_oper, code, NULL::VARCHAR AS child, NULL::DOUBLE AS tonnes
        FROM reported
        UNION ALL
        SELECT geo, year, wst_oper, parent_code, code,
               CASE WHEN child IS NULL THEN reported_tonnes
                    WHEN reported_tonnes IS NULL THEN tonnes END
        FROM climb JOIN links USING (code) LEFT JOIN reported USING (geo, year, wst_oper, code)),
    nodes AS (
        SELECT geo, year, wst_oper, code, count(DISTINCT child) AS n_children,
               round(sum(tonnes), 6) AS children_tonnes
        FROM climb GROUP BY ALL)
    SELECT geo, year, wst_oper AS operation_code, code AS waste_code, parent_code, reported_tonnes,
           n_children, children_tonnes, round(reported_tonnes - children_tonnes, 6) AS residual,
           abs(residual) <= round(0.01 * abs(reported_tonnes), 6) AS balanced
    FROM nodes LEFT JOIN links USING (code) LEFT JOIN reported USING (geo, year, wst_oper, code)"""
