"""Apply new pulls incrementally, rewriting only the affected areas of each table."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from scrapledger.datasets import TOTALS
from scrapledger.operators import arrivals, revisions
from scrapledger.operators.arrivals import SOURCE_FILE_COLUMNS
from scrapledger.operators.gold import build_gold_table
from scrapledger.operators.joins import lookup_join
from scrapledger.operators.revisions import DELETED, INSERTED, UNCHANGED, UPDATED
from scrapledger.policy import DEFAULT_POLICY, Policy
from scrapledger.session import cached, materialize
from scrapledger.sources.tables import GroupedTable
from scrapledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def seed_merged_totals(warehouse: Warehouse, totals: DataFrame) -> None:
    """Initialize the merge target from the Bronze totals, deduplicated by key."""
    initial_metadata = {
        "pulled_at": lit(None).cast("timestamp"),
        "last_action": lit(UNCHANGED),
    }
    seed_df = revisions.deduplicate_by_key(totals, TOTALS.key).withColumns(
        initial_metadata
    )
    warehouse.merged_totals.replace(seed_df)


def merge_pulls(warehouse: Warehouse, pulls: DataFrame) -> dict[str, int]:
    """Merge the latest pull per area into the stored totals and return key counts by action.

    A pull is a full snapshot of its area, so keys missing from it are deleted. A pull older than
    the stored data for its area is ignored.
    """
    table = warehouse.merged_totals
    source_keys = materialize(revisions.get_latest_pull_keys(pulls))
    existing_df = table.read_groups(source_keys)
    target_keys = revisions.get_latest_pull_keys(existing_df).withColumnRenamed(
        "pulled_at", "held"
    )
    is_not_older = col("held").isNull() | (col("pulled_at") >= col("held"))
    pull_keys = materialize(
        source_keys.join(target_keys, "geo", "left").where(is_not_older)
    )

    latest_pulls = revisions.filter_by_pull_keys(pulls, pull_keys)
    source_df = revisions.deduplicate_by_key(latest_pulls, [*TOTALS.key, "pulled_at"])
    target_df = lookup_join(existing_df, pull_keys.select("geo"), ["geo"], "left_semi")
    merged_df = materialize(revisions.classify_merge_actions(target_df, source_df))
    table.replace_groups(
        merged_df.where(col("last_action") != DELETED), groups=pull_keys
    )

    counts = dict.fromkeys((INSERTED, UPDATED, DELETED, UNCHANGED), 0)
    counts.update(merged_df.groupBy("last_action").count().collect())
    log.info("merged pulls: %s", counts)
    return counts


def store_revision_history(warehouse: Warehouse, pulls: DataFrame) -> DataFrame:
    """Overwrite the revision history of all observations and return the stored table."""
    return warehouse.revision_history.replace(revisions.revision_history(pulls))


def merge_pull_batch(
    state_table: GroupedTable, pulls: DataFrame, batch_id: int | str
) -> DataFrame:
    """Merge a batch of pulled rows into the panel holding the latest pull per area.

    Return the panel rows for areas whose latest pull the batch starts or extends. Late-arriving
    rows from older pulls are ignored. Idempotent: replaying a batch returns its original result.
    """
    if not state_table.has_batch(batch_id):
        existing_df = state_table.read_groups(pulls) if state_table.exists() else None
        with cached(revisions.build_changed_panels(pulls, existing_df)) as changed_df:
            state_table.replace_groups(changed_df, batch_id)
    return state_table.read_batch(batch_id)


def apply_pulls(
    warehouse: Warehouse,
    pulls: DataFrame,
    batch_id: int | str,
    countries: DataFrame,
    notes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Rebuild the stored Gold rows for the areas affected by one batch of pulled rows."""
    current_pulls, _ = warehouse.refresh_progress()
    changed_df = merge_pull_batch(current_pulls, pulls, batch_id)
    gold_df = build_gold_table(
        changed_df.dropna(subset="year"), countries, notes, policy
    )
    warehouse.gold.replace_groups(gold_df, batch_id, groups=changed_df)


def refresh_gold(
    warehouse: Warehouse,
    pulls: DataFrame,
    countries: DataFrame,
    notes: DataFrame,
    n_batches: int = 2,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally refresh Gold from the pulls, batched by ``loaded_at``.

    Progress is tracked per input file, so rows are applied regardless of load time, and is reset
    by a full Gold rebuild. Rows from non-file sources are always applied; reapplying a row is
    idempotent. A restarted run skips completed batches.
    """
    _, processed_files = warehouse.refresh_progress()
    pulls_with_source = arrivals.with_source_file(pulls)
    run_id = uuid.uuid4().hex
    if pulls_with_source is not None:
        files = pulls_with_source.select(*SOURCE_FILE_COLUMNS).distinct()
        files = materialize(
            files.subtract(processed_files.read())
            if processed_files.exists()
            else files
        )
        run_id = files.agg(F.hex(bit_xor(xxhash64(*SOURCE_FILE_COLUMNS)))).first()[0]
        if run_id is None:
            return warehouse.gold.read()
        pulls = arrivals.filter_by_source_files(pulls_with_source, files)

    for batch_end, batch_df in arrivals.split_by_arrival_time(
        pulls, "loaded_at", n_batches
    ).items():
        apply_pulls(
            warehouse, batch_df, f"{run_id}-{batch_end}", countries, notes, policy
        )
    if pulls_with_source is not None:
        processed_files.append(files, run_id)
    return warehouse.gold.read()
