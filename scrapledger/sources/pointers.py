"""Version pointers, which record the active versions of a table.

Filesystems cannot swap directories atomically, but they can create a small file atomically. The
current pointer is therefore the highest-numbered file in the pointer directory.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import SparkSession

from scrapledger.sources import catalog, folders


class VersionPointer(NamedTuple):
    """A table's active versions and the version written by each recent batch.

    ``base`` is the number of the last pointer that fully overwrote the table.
    """

    number: int
    base: int
    schema: str | None
    versions: list[int]
    batches: dict[str, int]


def read_latest_pointer(
    spark: SparkSession, folder: str, cached: VersionPointer | None = None
) -> VersionPointer | None:
    """Return the latest pointer or None, probing from ``cached`` to avoid a directory listing."""
    if cached and not folders.exists(spark, _pointer_path(folder, cached.number)):
        cached = None
    start = number = cached.number if cached else 0
    step = 1
    while step:
        found = folders.exists(spark, _pointer_path(folder, number + step))
        number, step = (number + step, 2 * step) if found else (number, step // 2)
    if number == start:
        return cached
    return VersionPointer(
        **json.loads(folders.read_text(spark, _pointer_path(folder, number)))
    )


def write(spark: SparkSession, folder: str, pointer: VersionPointer) -> None:
    """Commit a pointer as the latest. Fails if another writer has already used its number."""
    content = json.dumps(pointer._asdict()).encode()
    folders.create_file(spark, _pointer_path(folder, pointer.number), content)


def versions_sql(folder: str) -> str:
    """Build SQL that selects ``versions`` from the latest pointer at query time."""
    latest_pointer = "max(from_json(value, 'number bigint, versions array<int>'))"
    return f"SELECT {latest_pointer}.versions AS versions FROM {catalog.files_sql(folder, 'text')}"


def _pointer_path(folder: str, number: int) -> str:
    return f"{folder}/{number:08d}.json"
