"""Fault injection helpers that simulate a job failing mid-run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from scrapledger.sources.tables import PARTITION, GroupedTable, Table
from scrapledger.streaming.job import StreamJob


@contextmanager
def stopped_while_writing(path_part: str, skip: int = 0) -> Iterator[None]:
    """Inject and expect a write failure on a matching table, after ``skip`` successful writes.

    The failed write leaves a corrupt file and no pointer, as a killed job would.
    """
    original_write, matched_paths = Table._write, []

    def write_or_fail(table, df, path):
        if path_part in path:
            matched_paths.append(path)
            if len(matched_paths) > skip:
                output_dir = Path(
                    path, f"{PARTITION}=0" if isinstance(table, GroupedTable) else ""
                )
                output_dir.mkdir(parents=True)
                # Simulate a partial write: this is not a valid Parquet file.
                (output_dir / "part-00000.parquet").write_text("torn")
                raise OSError("stopped on purpose")
        return original_write(table, df, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def stopped_after_storing(job_type: type[StreamJob]) -> Iterator[None]:
    """Inject and expect a stream failure after a batch is stored but before it is checkpointed."""
    original_store = job_type.store

    def store_then_fail(job, df, batch):
        original_store(job, df, batch)
        raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job_type, "store", store_then_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
