"""Definitions of the two published datasets and their source schemas.

``totals`` holds counts, tonnes and rates per area and year; ``detail`` breaks the tonnes down by
waste category. Each has two sources: ``api`` (automated, codes only) and ``export`` (manual, with
a label column for every code).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

API = "api"
EXPORT = "export"

# The value columns of an observation, as opposed to its key columns.
MEASURES = ("obs_value", "obs_flag", "conf_status")

# Where a Bronze row came from and when it was loaded.
LINEAGE_COLUMNS = ("source_uri", "loaded_at")

# Waste categories that are not materials: the sum of all categories, and exported vehicles.
ALL_WASTE = "TOTAL"
EXPORTED_WASTE = "EXP"

# Maps the standard API header fields to Bronze columns.
API_FIELDS = {
    "DATAFLOW": "dataflow",
    "LAST UPDATE": "last_update",
    "freq": "freq",
    "wst_oper": "wst_oper",
    "waste": "waste",
    "unit": "unit",
    "geo": "geo",
    "TIME_PERIOD": "time_period",
    "OBS_VALUE": "obs_value",
    "OBS_FLAG": "obs_flag",
    "CONF_STATUS": "conf_status",
}

# Maps the fields of a labelled export, in file order, to Bronze columns.
EXPORT_FIELDS = {
    "STRUCTURE": "structure_kind",
    "STRUCTURE_ID": "structure_id",
    "STRUCTURE_NAME": "structure_name",
    "freq": "freq",
    "time_frequency": "time_frequency",
    "wst_oper": "wst_oper",
    "waste_management_operations": "waste_management_operations",
    "waste": "waste",
    "waste_label": "waste_label",
    "unit": "unit",
    "unit_of_measure": "unit_of_measure",
    "geo": "geo",
    "geo_label": "geo_label",
    "TIME_PERIOD": "time_period",
    "time_label": "time_label",
    "OBS_VALUE": "obs_value",
    "observation_value_label": "observation_value_label",
    "OBS_FLAG": "obs_flag",
    "obs_flag_label": "obs_flag_label",
    "CONF_STATUS": "conf_status",
    "conf_status_label": "conf_status_label",
}

# Maps flag names to the publisher's observation flag codes.
FLAG_CODES = {
    "estimated": "e",
    "imputed": "i",
    "low_reliability": "u",
    "provisional": "p",
}


@dataclass(frozen=True)
class CodedColumn:
    """Maps a coded Bronze column to its code list and its Silver code and label columns."""

    source: str
    codelist_id: str
    code: str
    label: str
    export_label: str


OPERATION = CodedColumn(
    "wst_oper",
    "WST_OPER",
    "operation_code",
    "operation_label",
    "waste_management_operations",
)
WASTE = CodedColumn("waste", "WASTE", "waste_code", "waste_label", "waste_label")
UNIT = CodedColumn("unit", "UNIT", "unit_code", "unit_label", "unit_of_measure")
FLAG = CodedColumn(
    "obs_flag", "OBS_FLAG", "obs_flag_raw", "obs_flag_label", "obs_flag_label"
)


@dataclass(frozen=True)
class Dataset:
    """A published dataset's natural key, coded columns and flags to decode."""

    name: str
    key: tuple[str, ...]
    coded: tuple[CodedColumn, ...]
    flags: tuple[str, ...]
    value_column: str

    @property
    def has_waste(self) -> bool:
        """Whether the dataset has a waste category dimension."""
        return WASTE in self.coded

    @property
    def api_header(self) -> list[str]:
        """The standard header of the dataset's API files."""
        return self._own(API_FIELDS)

    @property
    def api_columns(self) -> list[str]:
        """The Bronze columns that the standard API header maps to."""
        return self._own(API_FIELDS.values())

    @property
    def export_header(self) -> list[str]:
        """The declared field names of the dataset's labelled export."""
        return self._own(EXPORT_FIELDS)

    @property
    def export_columns(self) -> list[str]:
        """The Bronze columns of the labelled export, in file order."""
        return self._own(EXPORT_FIELDS.values())

    def _own(self, names: Iterable[str]) -> list[str]:
        excluded = () if self.has_waste else (WASTE.source, WASTE.export_label)
        return [name for name in names if name not in excluded]


TOTALS = Dataset(
    name="totals",
    key=("freq", "wst_oper", "unit", "geo", "time_period"),
    coded=(OPERATION, UNIT, FLAG),
    flags=("estimated", "imputed", "low_reliability"),
    value_column="obs_value",
)
DETAIL = Dataset(
    name="detail",
    key=("freq", "wst_oper", "waste", "unit", "geo", "time_period"),
    coded=(OPERATION, WASTE, UNIT, FLAG),
    flags=("estimated", "imputed", "low_reliability", "provisional"),
    value_column="obs_value_tonnes",
)
DATASETS = (TOTALS, DETAIL)
