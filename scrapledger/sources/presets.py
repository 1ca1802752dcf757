"""Manually maintained reference tables for the European statistics, used as job defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrapledger.sources.inputs import SCHEMAS

# Reporting areas as (publisher code, ISO code, name, is_member, is_aggregate). The two codes differ
# only for Greece. The three non-EU countries are subject to the same targets.
EUROPEAN_AREAS = (
    ("AT", "AT", "Austria", True, False),
    ("BE", "BE", "Belgium", True, False),
    ("BG", "BG", "Bulgaria", True, False),
    ("CY", "CY", "Cyprus", True, False),
    ("CZ", "CZ", "Czechia", True, False),
    ("DE", "DE", "Germany", True, False),
    ("DK", "DK", "Denmark", True, False),
    ("EE", "EE", "Estonia", True, False),
    ("EL", "GR", "Greece", True, False),
    ("ES", "ES", "Spain", True, False),
    ("EU27_2020", None, "European Union - 27 countries (from 2020)", None, True),
    ("FI", "FI", "Finland", True, False),
    ("FR", "FR", "France", True, False),
    ("HR", "HR", "Croatia", True, False),
    ("HU", "HU", "Hungary", True, False),
    ("IE", "IE", "Ireland", True, False),
    ("IS", "IS", "Iceland", False, False),
    ("IT", "IT", "Italy", True, False),
    ("LI", "LI", "Liechtenstein", False, False),
    ("LT", "LT", "Lithuania", True, False),
    ("LU", "LU", "Luxembourg", True, False),
    ("LV", "LV", "Latvia", True, False),
    ("MT", "MT", "Malta", True, False),
    ("NL", "NL", "Netherlands", True, False),
    ("NO", "NO", "Norway", False, False),
    ("PL", "PL", "Poland", True, False),
    ("PT", "PT", "Portugal", True, False),
    ("RO", "RO", "Romania", True, False),
    ("SE", "SE", "Sweden", True, False),
    ("SI", "SI", "Slovenia", True, False),
    ("SK", "SK", "Slovakia", True, False),
)

# Anomalies with a verified cause, as (ISO code, year, cause).
DOCUMENTED_ANOMALIES = (
    ("MT", 2023, "Material was stockpiled to be exported later at better prices."),
    (
        "PL",
        2019,
        "A backlog was treated on top of the year's intake, taking both rates past 100%.",
    ),
    (
        "PL",
        2020,
        "The backlog was still being worked off, at a slower pace than in 2019.",
    ),
    (
        "DK",
        2019,
        "A small backlog was worked off, which took only the recovery rate above 100%.",
    ),
    ("DK", 2020, "Work on the backlog went on and kept the recovery rate above 100%."),
    ("GR", 2015, "Dismantlers stockpiled material while scrap metal sold cheaply."),
    (
        "GR",
        2019,
        "Dismantlers stockpiled material again, for the same reason as in 2015.",
    ),
)


def european_countries(spark: SparkSession) -> DataFrame:
    """Return the country table: 27 EU members, three non-members and the published aggregate."""
    return spark.createDataFrame(EUROPEAN_AREAS, SCHEMAS["countries"])


def documented_anomalies(spark: SparkSession) -> DataFrame:
    """Return the anomaly notes table for :func:`european_countries`."""
    return spark.createDataFrame(DOCUMENTED_ANOMALIES, SCHEMAS["anomaly_notes"])
