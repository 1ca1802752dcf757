"""The compliance queries in DuckDB SQL."""

from scrapledger.queries.gold_sql import ANOMALY_SCREEN, COUNTRY_ROWS, STATUS_CLASS

REPORTING_GAPS = f"""
    WITH gold AS {COUNTRY_ROWS},
    span AS (SELECT generate_series(min(year), max(year)) AS years FROM gold),
    missing AS (
        SELECT geo, year, years, year - row_number() OVER (PARTITION BY geo ORDER BY year) AS run
        FROM (
            SELECT geo, years, unnest(years) AS year
            FROM (SELECT geo, (FROM span) AS years FROM countries WHERE NOT is_aggregate))
        ANTI JOIN (FROM gold WHERE recycling_rate IS NOT NULL) USING (geo, year))
    SELECT geo, min(year) AS first_year, max(year) AS last_year, count(*) AS n_years,
           CASE WHEN n_years = len(years) THEN 'never' WHEN first_year = years[1] THEN 'leading'
                WHEN last_year = years[-1] THEN 'trailing' ELSE 'inner' END AS gap_kind
    FROM missing GROUP BY geo, run, years"""

COMPLIANCE_STREAKS = f"""
    SELECT geo, min(year) AS first_year, max(year) AS last_year, count(*) AS n_years, status,
           min(recycling_rate) AS lowest_rate, max(recycling_rate) AS highest_rate,
           max(year) = max(max(year)) OVER (PARTITION BY geo) AS is_latest
    FROM (
        SELECT *, year - row_number() OVER (PARTITION BY geo, status ORDER BY year) AS run
        FROM ({STATUS_CLASS}) WHERE scope = 'country' AND status IS NOT NULL)
    GROUP BY geo, status, run"""

STOCKPILE_BACKLOG = f"""
    WITH RECURSIVE shortfalls AS (
        SELECT geo, year, weight_tonnes * (95 - recovery_rate) / 100 AS shortfall_tonnes,
               row_number() OVER (PARTITION BY geo ORDER BY year) AS step
        FROM {COUNTRY_ROWS} WHERE recovery_rate IS NOT NULL AND weight_tonnes > 0),
    walk AS (
        SELECT *, greatest(shortfall_tonnes, 0) AS backlog_tonnes FROM shortfalls WHERE step = 1
        UNION ALL
        SELECT s.*, greatest(backlog_tonnes + s.shortfall_tonnes, 0)
        FROM walk JOIN shortfalls AS s ON s.geo = walk.geo AND s.step = walk.step + 1)
    SELECT * EXCLUDE (step) FROM walk"""

TARGET_SENSITIVITY = f"""
    SELECT year, recycling_target, recovery_target,
           count(*) FILTER (recycling_rate >= recycling_target AND recovery_rate >= recovery_target)
               AS n_met,
           count(*) FILTER (recycling_rate < recycling_target OR recovery_rate < recovery_target)
               AS n_missed,
           count(*) - n_met - n_missed AS n_unknown
    FROM (SELECT *, unnest([85, 90, 95, 100]) AS recovery_target
          FROM (SELECT *, unnest([80, 85, 90, 95]) AS recycling_target FROM {COUNTRY_ROWS}))
    GROUP BY year, recycling_target, recovery_target"""

ANOMALY_THRESHOLD_SWEEP = f"""
    WITH extremes AS (
        SELECT greatest(s.recycling_rate, s.recovery_rate) AS peak,
               greatest(abs(s.recycling_rate - prev_recycling_rate),
                        abs(s.recovery_rate - prev_recovery_rate)) AS swing,
               anomaly_type = 'documented' AS documented
        FROM ({ANOMALY_SCREEN}) AS s JOIN {COUNTRY_ROWS} USING (geo, year))
    """ + " UNION ALL ".join(
    f"""SELECT {ceiling} AS rate_ceiling, {limit} AS swing_limit,
               count(*) FILTER (peak > {ceiling} OR swing > {limit}) AS n_flagged,
               count(*) FILTER (documented AND (peak > {ceiling} OR swing > {limit})) AS n_caught,
               count(*) FILTER (documented) - n_caught AS n_missed,
               n_caught / nullif(n_caught + n_missed, 0) AS recall
        FROM extremes""" for ceiling in (100, 105, 110) for limit in (5, 10, 15, 20, 25)
)

RATE_TREND = f"""
    SELECT geo, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
           regr_slope(recycling_rate, year) AS slope,
           avg(recycling_rate) + slope * (2030 - avg(year)) AS rate_2030
    FROM {COUNTRY_ROWS} WHERE recycling_rate IS NOT NULL AND anomaly_type IS NULL
    GROUP BY geo HAVING n_years >= 3"""
