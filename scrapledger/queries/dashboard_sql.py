"""The dashboard queries in DuckDB SQL."""

from scrapledger.queries.gold_sql import COUNTRY_ROWS, GOLD_COUNTRY_YEAR, STATUS_CLASS

_COUNTRY_STATUS = f"(SELECT * FROM ({STATUS_CLASS}) WHERE scope = 'country')"

_RATE_TEXTS = """
    coalesce(printf('%.1f%%', recycling_rate), 'n/a') AS recycling_text,
    coalesce(printf('%.1f%%', recovery_rate), 'n/a') AS recovery_text"""

AVAILABLE_PERIODS = f"""
    SELECT *, position = 1 AS is_default
    FROM (SELECT year, row_number() OVER (ORDER BY year DESC) AS position
          FROM {COUNTRY_ROWS} GROUP BY year)"""

_THREE_YEARS = f"""
    chosen AS (SELECT year FROM ({AVAILABLE_PERIODS}) WHERE position <= 3),
    reporting AS (
        SELECT * FROM {COUNTRY_ROWS} JOIN chosen USING (year) WHERE recycling_rate IS NOT NULL)"""

PERIOD_SLICE = f"""
    SELECT geo, year, country_name, recycling_rate, recovery_rate, status
    FROM {_COUNTRY_STATUS}
    QUALIFY year = max(year) OVER () AND recycling_rate IS NOT NULL"""

COMPLIANCE_SUMMARY = f"""
    SELECT year, count(*) FILTER (status = 'pass') AS n_pass, count(recycling_rate) AS n_total
    FROM {_COUNTRY_STATUS} GROUP BY year"""

REPORTING_ENTITIES = f"""
    WITH {_THREE_YEARS}
    SELECT year, count(DISTINCT country_name) AS n_countries, count(DISTINCT geo) AS n_geos
    FROM chosen LEFT JOIN reporting USING (year) GROUP BY year
    UNION ALL SELECT NULL, count(DISTINCT country_name), count(DISTINCT geo) FROM reporting"""

RATE_RANKING = f"""
    SELECT row_number() OVER (ORDER BY status_no, recycling_rate, country_name, geo) AS position,
           geo, country_name, year, recycling_rate, status, status_label
    FROM ({PERIOD_SLICE})
    JOIN (VALUES (1, 'pass', 'Meets 85% target'), (2, 'fail', 'Below 85% target'),
                 (3, 'documented', 'Documented anomaly'), (4, 'undiagnosed', 'Flagged, undiagnosed')
         ) AS captions (status_no, status, status_label) USING (status)"""

PERIOD_COMPARISON = f"""
    WITH {_THREE_YEARS},
    anchors AS (
        SELECT row_number() OVER (ORDER BY recycling_rate, country_name, geo) AS position,
               geo, country_name
        FROM reporting WHERE year = (SELECT max(year) FROM chosen))
    SELECT position, geo, slots.country_name, year, recycling_rate
    FROM (SELECT *, unnest((SELECT list(year) FROM chosen)) AS year FROM anchors) AS slots
    LEFT JOIN reporting USING (geo, year)"""

LATEST_PERIOD_SLICE = f"""
    SELECT geo, iso_code, country_name, year, recycling_rate
    FROM {COUNTRY_ROWS} WHERE year = greatest(2015, 2021, 2019) AND recycling_rate IS NOT NULL"""

AGGREGATE_TREND = f"""
    SELECT geo, country_name, year, row_number() OVER (PARTITION BY geo ORDER BY year) AS position,
           recycling_rate, recovery_rate,
           85::DOUBLE AS recycling_target, 95::DOUBLE AS recovery_target
    FROM ({GOLD_COUNTRY_YEAR}) WHERE is_aggregate"""

LATEST_AGGREGATE = f"""
    SELECT geo, country_name, year, recycling_rate, recovery_rate, {_RATE_TEXTS}
    FROM ({GOLD_COUNTRY_YEAR}) WHERE is_aggregate
    QUALIFY year = max(year) OVER (PARTITION BY geo)"""

DOCUMENTED_REPORT = f"""
    SELECT row_number() OVER (ORDER BY country_name, year, geo) AS position,
           geo, country_name, year, {_RATE_TEXTS}, anomaly_note
    FROM {COUNTRY_ROWS} WHERE anomaly_type = 'documented'"""

UNDIAGNOSED_REPORT = f"""
    SELECT row_number() OVER (ORDER BY country_name, year, geo) AS position,
           geo, country_name, year, {_RATE_TEXTS}
    FROM {COUNTRY_ROWS} WHERE anomaly_type = 'flagged_undiagnosed'"""

_PANELS = {
    "available_periods": AVAILABLE_PERIODS,
    "period_slice": PERIOD_SLICE,
    "compliance_summary": COMPLIANCE_SUMMARY,
    "reporting_entities": REPORTING_ENTITIES,
    "rate_ranking": RATE_RANKING,
    "period_comparison": PERIOD_COMPARISON,
    "latest_period_slice": LATEST_PERIOD_SLICE,
    "aggregate_trend": AGGREGATE_TREND,
    "latest_aggregate": LATEST_AGGREGATE,
    "documented_report": DOCUMENTED_REPORT,
    "undiagnosed_report": UNDIAGNOSED_REPORT,
}

DASHBOARD_REFRESH = " UNION ALL ".join(
    f"""SELECT '{name}' AS panel, count(*) AS n_rows, min(year) AS first_year,
               max(year) AS last_year FROM ({statement})"""
    for name, statement in _PANELS.items()
)
