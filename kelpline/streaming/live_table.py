"""Incremental maintenance of result tables over late, duplicate and out-of-order updates.

Each row must count exactly once however late it arrives, so there is no watermark. Rows are deduplicated by row_id
in Spark's on-disk state store (RocksDB). Each micro-batch is reduced to partial aggregates (*tallies*), which are
merged into the stored aggregates that the result is derived from. A micro-batch looks up only the affected keys
and upserts only their rows, as a patch to each table.

The tables are committed atomically with the micro-batch ID. If the stream stops before the commit, the batch
is reprocessed against the previous tables; if it stops after, the replayed batch is detected and skipped.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from kelpline.operators.joins import join_lookup, semi_join, anti_join
from kelpline.sources.files import Folder
from kelpline.sources.raw import UPDATES
from kelpline.sources.scratch import checkpoint
from kelpline.sources.warehouse import Warehouse, empty_dataframe

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the key count for progress metrics costs an extra lookup per row.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger options. Without a ``poll_interval`` (e.g. '1 minute'), a stream stops once caught up."""

    files_per_batch: int = 1000
    poll_interval: str | None = None


AVAILABLE_NOW = Pace()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A stream keeps the values it started with."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    options: Pace,
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the stream's checkpoint in the output directory."""
    spark = warehouse.spark

    def on_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        # Adaptive query execution is disabled in a stateful stream's session. The union rebinds the batch to
        # the caller's session, where adaptive join planning and skew handling apply as in any batch job.
        process_batch(
            empty_dataframe(spark, batch_df.schema).unionByName(batch_df),
            micro_batch_id,
        )

    trigger = (
        {"processingTime": options.poll_interval}
        if options.poll_interval
        else {"availableNow": True}
    )
    writer = df.writeStream.foreachBatch(on_batch).trigger(**trigger)
    with _state_store_defaults(spark):
        query = writer.start(checkpointLocation=f"{warehouse.root}/streams/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _identity(tallies: DataFrame) -> DataFrame:
    return tallies


@dataclass(frozen=True)
class LiveTable:
    """A result table maintained incrementally from the update stream.

    ``tally`` maps each update row to a partial aggregate, preserving its row_id. It runs before the first
    shuffle, so only the columns it selects are read and shuffled. ``merges`` maps each measure column to its
    aggregate function; all other columns form the grouping key. ``retain`` filters out obsolete aggregates, and
    ``report`` converts the rest into result rows.

    Aggregates that affect each other share a ``tally_key``, and those feeding one result row share a ``result_key``,
    which is equal to or a subset of ``tally_key``. List the most selective column first.
    """

    name: str
    tally_key: tuple[str, ...]
    result_key: tuple[str, ...]
    tally: Transform
    merges: Mapping[str, Callable[[str], Column]]
    report: Transform
    retain: Transform = _identity

    @property
    def _tallies(self) -> str:
        return f"{self.name}_tallies"

    def follow(
        self, spark: SparkSession, data_dir: str, output_dir: str | None, options: Pace
    ) -> DataFrame:
        """Apply the update stream to the table and return the updated table."""
        warehouse = Warehouse(spark, output_dir)
        updates_df = UPDATES.read_stream(spark, data_dir, options.files_per_batch)
        tallies = self.tally(updates_df).dropDuplicates(["row_id"]).drop("row_id")
        if self.name not in warehouse.notes:
            self._set_up(
                warehouse, self._merged(empty_dataframe(spark, tallies.schema))
            )
        elif not Folder(spark, warehouse.root).has(f"streams/{self.name}"):
            raise FileNotFoundError(
                f"{self.name} has lost its checkpoint; start again in a new output folder"
            )
        run_stream(
            tallies, partial(self._absorb, warehouse), warehouse, self.name, options
        )
        return warehouse.read(self.name)

    def _merged(self, tallies: DataFrame) -> DataFrame:
        group_columns = [name for name in tallies.columns if name not in self.merges]
        return tallies.groupBy(*group_columns).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in self.merges.items())
        )

    def _set_up(self, warehouse: Warehouse, empty_df: DataFrame) -> None:
        warehouse.declare(self._tallies, empty_df.schema)
        warehouse.declare(self.name, self.report(empty_df).schema)
        warehouse.notes[self.name] = {"last_batch": -1}

    def _absorb(
        self, warehouse: Warehouse, tallies: DataFrame, micro_batch_id: int
    ) -> None:
        progress = warehouse.notes[self.name]
        # Evaluate even a replayed batch, because doing so commits its row IDs to the state store.
        batch_df = checkpoint(self._merged(tallies))
        if micro_batch_id <= progress["last_batch"]:
            return
        tally_keys_df, result_keys_df = (
            batch_df.select(*key).distinct()
            for key in (self.tally_key, self.result_key)
        )
        stored_df = warehouse.read(self._tallies)
        stored_df = (
            semi_join(stored_df, result_keys_df)
            if warehouse.folders(self._tallies)
            else stored_df
        )
        merged_df = self._merged(
            self.retain(
                join_lookup(
                    stored_df, tally_keys_df, self.tally_key, "left_semi"
                ).unionByName(batch_df)
            )
        )
        current_df = warehouse.patch(self._tallies, tally_keys_df, merged_df)
        if self.result_key != self.tally_key:
            current_df = current_df.unionByName(anti_join(stored_df, tally_keys_df))
        warehouse.patch(self.name, result_keys_df, self.report(current_df))
        progress["last_batch"] = micro_batch_id
        warehouse.publish()
