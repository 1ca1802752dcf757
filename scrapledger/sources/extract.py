"""CSV extract of the Gold table, consumed by the dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from scrapledger.operators.gold import GOLD_TYPES
from scrapledger.sources.tables import Table

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}

# Multiline CSV files are not splittable, so cap the size of each file.
_ROWS_PER_FILE = 1_000_000


class CsvExtract(Table):
    """The Gold table as CSV files with headers, globally sorted by area and year in filename order.

    All values round-trip, except that empty strings are read back as null.
    """

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = df.select(*GOLD_TYPES).orderBy("geo", "year")
        return sorted_df.write.format("csv").options(
            **_CSV_OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            emptyValue="",
            maxRecordsPerFile=_ROWS_PER_FILE,
        )

    def _store_schema(self, df: DataFrame) -> None:
        """Skip the schema file, since every CSV file has a header."""

    def _load(self, schema: str, versions: Sequence[int]) -> DataFrame:
        paths = list(map(self.folder_of, versions))
        gold_schema = ", ".join(f"{name} {dtype}" for name, dtype in GOLD_TYPES.items())
        reader = self.spark.read.schema(gold_schema).options(**_CSV_OPTIONS)
        return reader.csv(paths, multiLine=True, enforceSchema=False, mode="FAILFAST")
