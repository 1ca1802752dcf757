"""Versioned Parquet tables that remain readable during writes.

Overwriting a directory deletes the old rows before the new ones exist. Instead, each write adds a
new version as a partition under ``rows``, and is committed only once the table's pointer references
it. A failed or cancelled job therefore leaves the table unchanged. Each table supports one writer
at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from scrapledger.operators.joins import lookup_join, push_down_key_filter
from scrapledger.sources import folders, pointers
from scrapledger.sources.catalog import files_sql, quote_literal
from scrapledger.sources.pointers import VersionPointer

# Partition columns, and the partition holding a version's tombstones (keys of groups it replaces).
VERSION = "stored_version"
PARTITION = "stored_partition"
TOMBSTONE_PARTITION = -1

_TOMBSTONE_FOLDER = f"{PARTITION}={TOMBSTONE_PARTITION}"
_IS_ACTIVE_VERSION = f"array_contains((SELECT versions FROM pointer), {VERSION})"

# A restarted job replays only its last batch, so a short history is enough.
_MAX_TRACKED_BATCHES = 32


class Table:
    """A versioned table that supports full overwrites and appends.

    Reading before the first write returns no rows if ``empty_schema`` is set, and fails otherwise.
    ``own_folders`` tracks the directories created by this instance.
    """

    _schema_folder = ""

    def __init__(self, spark: SparkSession, path: str, empty_schema: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.own_folders: set[str] = set()
        self._unwritten = VersionPointer(0, 0, empty_schema, [], {})
        self._newest = None

    def pointer(self) -> VersionPointer:
        """Return the table's state as of the latest commit."""
        self._newest = pointers.read_latest_pointer(
            self.spark, f"{self.path}/pointers", self._newest
        )
        return self._newest or self._unwritten

    def folder_of(self, version: int) -> str:
        """Return the data directory of a version."""
        return f"{self.path}/rows/{VERSION}={version:08d}"

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.pointer().number > 0

    def has_batch(self, batch: int | str | None) -> bool:
        """Return whether the batch ID is among the recently committed batches."""
        return batch is not None and str(batch) in self.pointer().batches

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        pointer = self._written()
        return self._load(pointer.schema, pointer.versions)

    def read_batch(self, batch: int | str) -> DataFrame:
        """Read the rows written by a recent batch."""
        pointer = self._written()
        return self._load(pointer.schema, [pointer.batches[str(batch)]])

    def as_sql(self) -> str:
        """Build the SQL for a view that resolves the latest pointer at query time.

        The pointer comes first in the query so that it is listed before the files it references.
        """
        path = folders.qualify_path(self.spark, self.path)
        pointer_sql = pointers.versions_sql(f"{path}/pointers")
        return f"WITH pointer AS ({pointer_sql}) {self._select_sql(f'{path}/rows')}"

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema with ``df``, and return the new snapshot."""
        pointer_number = self.pointer().number
        self._add(df, VersionPointer(pointer_number, pointer_number + 1, None, [], {}))
        return self.read()

    def append(self, df: DataFrame, batch: int | str | None = None) -> None:
        """Append rows. The write is idempotent if a ``batch`` ID is given."""
        if not self.has_batch(batch):
            self._add(df, self.pointer(), batch)

    def compact(self) -> None:
        """Compact the table into a single version if it has more than one."""
        if len(self.pointer().versions) > 1:
            self._add(self.read(), self.pointer()._replace(versions=[]))

    def _add(
        self, df: DataFrame, parent: VersionPointer, batch: int | str | None = None
    ) -> None:
        """Write a new version, then commit a pointer to it and to the versions in ``parent``."""
        spark, data_df = self.spark, df.drop(PARTITION)
        candidate_versions = count(max(self.pointer().versions, default=0) + 1)
        version = next(
            n
            for n in candidate_versions
            if not folders.exists(spark, self.folder_of(n))
        )
        self.own_folders.add(self.folder_of(version))
        self._write(df, self.folder_of(version))

        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in data_df.dtypes)
        batches = (
            parent.batches if batch is None else {**parent.batches, str(batch): version}
        )
        recent_batches = dict(list(batches.items())[-_MAX_TRACKED_BATCHES:])
        pointer = VersionPointer(
            parent.number + 1,
            parent.base,
            schema,
            [*parent.versions, version],
            recent_batches,
        )
        pointers.write(spark, f"{self.path}/pointers", pointer)
        self._newest = pointer
        self._store_schema(data_df)

    def _store_schema(self, df: DataFrame) -> None:
        """Write a schema-only file to version 0, since SQL infers the schema from the first file.

        Filenames count down so that the schema of the latest full overwrite sorts first.
        """
        relative_path = (
            f"{self._schema_folder}{10**8 - 1 - self._newest.base:08d}.parquet"
        )
        path = f"{self.folder_of(0)}/{relative_path}"
        buffer = pa.BufferOutputStream()
        if not folders.exists(self.spark, path):
            pq.write_table(to_arrow_schema(df.schema).empty_table(), buffer)
            folders.create_file(self.spark, path, buffer.getvalue().to_pybytes())

    def _written(self) -> VersionPointer:
        pointer = self.pointer()
        if pointer.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return pointer

    def _select_sql(self, folder: str) -> str:
        return f"SELECT * EXCEPT ({VERSION}) FROM {files_sql(folder)} WHERE {_IS_ACTIVE_VERSION}"

    def _write(self, df: DataFrame, path: str) -> None:
        self._writer(df).save(path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _load(self, schema: str, versions: Sequence[int]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self.folder_of, versions))


class GroupedTable(Table):
    """A merge-on-read table whose writes replace whole groups, such as all rows of an area or feed.

    A version stores only the new rows and tombstones for the groups they replace, so write cost is
    proportional to the change. Readers drop superseded rows with an anti join. Spark sizes each
    version's partitions from its data. The grouping columns must not be null.

    Tombstones are scanned from their own directories. Spark estimates a scan's size from all its
    files regardless of filters, and would otherwise shuffle the rows even for a single tombstone.
    """

    _schema_folder = f"{_TOMBSTONE_FOLDER}/"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_by: Sequence[str],
        empty_schema: str | None = None,
    ):
        super().__init__(spark, path, empty_schema)
        self.group_by = list(group_by)

    def read_groups(self, groups: DataFrame) -> DataFrame:
        """Read the rows whose group key appears in ``groups``."""
        group_keys = groups.select(*self.group_by).distinct()
        df = push_down_key_filter(self.read(), groups, self.group_by[0])
        return lookup_join(df, group_keys, self.group_by, "left_semi").select(
            *df.columns
        )

    def read_stored(self) -> DataFrame:
        """Read every stored row with its version, partition and an ``is_replaced`` flag."""
        pointer = self._written()
        df, tombstones = self._rows_and_keys(pointer.schema, pointer.versions)
        latest_tombstones = tombstones.groupBy(*self.group_by).agg(
            F.max(VERSION).alias("is_replaced")
        )
        is_replaced = coalesce(col("is_replaced") > col(VERSION), lit(False))
        return df.join(latest_tombstones, self.group_by, "left").withColumn(
            "is_replaced", is_replaced
        )

    def replace_groups(
        self,
        df: DataFrame,
        batch: int | str | None = None,
        groups: DataFrame | None = None,
        gathered: bool = False,
    ) -> None:
        """Replace groups with the rows in ``df``. The write is idempotent if a ``batch`` ID is given.

        By default, the groups present in ``df`` are replaced. Passing ``groups`` avoids recomputing
        ``df``, and any additional groups it lists are deleted. Set ``gathered`` if ``df`` is already
        partitioned by group, to write it without a shuffle.
        """
        output_df = self._placed(df, gathered)
        if self.exists():
            tombstones = (
                (df if groups is None else groups).select(*self.group_by).distinct()
            )
            tombstones = tombstones.withColumn(PARTITION, lit(TOMBSTONE_PARTITION))
            output_df = output_df.unionByName(tombstones, allowMissingColumns=True)
        self.append(output_df, batch)

    def _placed(self, df: DataFrame, gathered: bool = False) -> DataFrame:
        partitioned_df = df if gathered else df.hint("rebalance", *self.group_by)
        return partitioned_df.withColumn(PARTITION, spark_partition_id())

    def _rows_and_keys(
        self, schema: str, versions: Sequence[int]
    ) -> tuple[DataFrame, DataFrame]:
        def read_paths(paths: list[str]) -> DataFrame:
            reader = self.spark.read.schema(f"{schema}, {VERSION} int, {PARTITION} int")
            if paths:
                reader = reader.option("basePath", f"{self.path}/rows")
            return reader.parquet(*paths)

        paths = list(map(self.folder_of, versions))
        tombstone_paths = [f"{path}/{_TOMBSTONE_FOLDER}" for path in paths[1:]]
        tombstones = read_paths(
            [path for path in tombstone_paths if folders.exists(self.spark, path)]
        )
        return (
            read_paths(paths).where(col(PARTITION) != TOMBSTONE_PARTITION),
            tombstones,
        )

    def _is_replaced_sql(self) -> str:
        key_conditions = [f"old.`{name}` = new.`{name}`" for name in self.group_by]
        return " AND ".join([*key_conditions, f"old.{VERSION} < new.{VERSION}"])

    def _select_sql(self, folder: str) -> str:
        rows_sql = f"{files_sql(folder)} WHERE {_IS_ACTIVE_VERSION} AND {PARTITION} != {TOMBSTONE_PARTITION}"
        tombstones_sql = f"{files_sql(f'{folder}/*/{_TOMBSTONE_FOLDER}')} WITH (basePath = {quote_literal(folder)})"
        return f"""
            SELECT * EXCEPT ({VERSION}, {PARTITION}) FROM (SELECT * FROM {rows_sql}) AS old
            ANTI JOIN (SELECT * FROM {tombstones_sql} WHERE {_IS_ACTIVE_VERSION}) AS new
            ON {self._is_replaced_sql()}"""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partitioned_df = df if PARTITION in df.columns else self._placed(df)
        sorted_df = partitioned_df.sortWithinPartitions(PARTITION, *self.group_by)
        return super()._writer(sorted_df).partitionBy(PARTITION)

    def _load(self, schema: str, versions: Sequence[int]) -> DataFrame:
        df, tombstones = self._rows_and_keys(schema, versions)
        if len(versions) > 1:
            is_replaced = expr(self._is_replaced_sql())
            df = df.alias("old").join(tombstones.alias("new"), is_replaced, "left_anti")
        return df.drop(VERSION, PARTITION)
