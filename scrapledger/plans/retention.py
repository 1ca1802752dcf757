"""Reclaim storage used by rows that later writes have superseded.

A process deletes only the folders it created. Folders from earlier processes are listed instead,
so that a storage administrator can delete them once no readers are using them.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import bool_and, bool_or, col, format_string

from scrapledger.session import materialize, run_concurrently, scratch_space
from scrapledger.sources import folders
from scrapledger.sources.tables import (
    PARTITION,
    TOMBSTONE_PARTITION,
    VERSION,
    GroupedTable,
    Table,
)
from scrapledger.sources.warehouse import Warehouse


def vacuum_written_tables(warehouse: Warehouse) -> list[str]:
    """Run :func:`free_replaced_rows` on the tables written by this warehouse instance.

    Archived pulls are not affected.
    """
    written_tables = [table for table in warehouse.tables.values() if table.own_folders]
    unowned_paths = run_concurrently(
        warehouse.spark,
        [partial(free_replaced_rows, table) for table in written_tables],
    )
    return sorted(chain(*unowned_paths))


def free_replaced_rows(table: Table) -> list[str]:
    """Delete obsolete folders written by this table instance and return the other obsolete paths.

    Current groups are first rewritten out of partitions that also contain superseded rows. No other
    partitions are rewritten, but a large group spans several, so a second pass may be needed. A
    query that is reading a deleted folder fails and can safely be retried.
    """
    stale_partitions = _find_stale_partitions(table)
    while mixed_partitions := [
        name for name, is_empty in stale_partitions.items() if not is_empty
    ]:
        with scratch_space(table.spark):
            current_df = (
                table.read_stored()
                .where(_partition_name().isin(mixed_partitions))
                .where("!is_replaced")
            )
            groups = materialize(current_df.select(*table.group_by).distinct())
            table.replace_groups(table.read_groups(groups), groups=groups)
        stale_partitions = _find_stale_partitions(table)

    latest_folder = table.folder_of(max(table.pointer().versions, default=0))
    uncommitted_folders = [
        folder for folder in table.own_folders if folder > latest_folder
    ]
    unowned_paths = []
    for path in [*_find_obsolete_paths(table, stale_partitions), *uncommitted_folders]:
        if table.own_folders & {path, path.rpartition("/")[0]}:
            folders.remove(table.spark, path)
            table.own_folders.discard(path)
        else:
            unowned_paths.append(path)
    return unowned_paths


def superseded(table: Table) -> list[str]:
    """List the folders that contain no current rows, without modifying anything."""
    return _find_obsolete_paths(table, _find_stale_partitions(table))


def count_stored_rows(table: GroupedTable) -> int:
    """Count the rows in all of a table's files, including superseded and uncommitted rows."""
    df = table.spark.read.schema(f"{VERSION} int, {PARTITION} int").parquet(
        f"{table.path}/rows"
    )
    return df.where(col(PARTITION) != TOMBSTONE_PARTITION).count()


def _find_stale_partitions(table: Table) -> dict[str, bool]:
    """Map each partition containing superseded rows to whether all its rows are superseded.

    Only the grouping columns are read, and the collected names are fewer than the files that
    Spark already lists.
    """
    if not isinstance(table, GroupedTable) or len(table.pointer().versions) < 2:
        return {}
    flags = bool_and("is_replaced").alias("is_empty"), bool_or("is_replaced").alias(
        "is_stale"
    )
    partitions = table.read_stored().groupBy(VERSION, PARTITION).agg(*flags)
    return dict(
        partitions.where("is_stale").select(_partition_name(), "is_empty").collect()
    )


def _partition_name() -> Column:
    return format_string(f"{VERSION}=%08d/{PARTITION}=%d", VERSION, PARTITION)


def _find_obsolete_paths(table: Table, stale_partitions: dict[str, bool]) -> list[str]:
    pointer = table.pointer()
    rows_path = f"{table.path}/rows"
    existing_paths = {
        f"{rows_path}/{name}" for name in folders.entry_names(table.spark, rows_path)
    }
    # Version 0 holds the schema, and a version after the latest may be a write in progress.
    obsolete_versions = {*range(1, max(pointer.versions, default=0))} - {
        *pointer.versions
    }
    obsolete_paths = existing_paths & set(map(table.folder_of, obsolete_versions))
    obsolete_paths |= {
        f"{rows_path}/{name}" for name, is_empty in stale_partitions.items() if is_empty
    }
    # A restarted stream still needs its last batch.
    last_batch = tuple(map(table.folder_of, pointer.batches.values()))[-1:]
    return sorted(path for path in obsolete_paths if not path.startswith(last_batch))
