"""Write streams to a warehouse with exactly-once semantics.

Spark's checkpoint ties each micro-batch (poll) ID to its input. Every write is a load named after that
ID, so a micro-batch replayed after a restart writes only the loads that it had not yet committed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millgauge.operators.groups import join_lookup, measured
from millgauge.operators.ordering import first_per_group
from millgauge.session import materialize, scratch_scope
from millgauge.sources.warehouse import Warehouse

FILE_POLL_INTERVAL = "10 seconds"
SCORING_INTERVAL = "10 minutes"

_MAX_LISTED_IDS = 4096
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Poll:
    """One micro-batch of a stream. ``arrived`` is an optional SQL predicate that matches its rows."""

    warehouse: Warehouse
    stream: str
    number: int
    arrived: str | None = None

    @property
    def name(self) -> str:
        """The micro-batch's name, unique within the warehouse."""
        return f"{self.stream}-{self.number}"

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
        roll_up: bool = True,
    ) -> None:
        """Append ``df`` to ``table`` unless an earlier attempt already did; see ``Warehouse.append_poll``."""
        self.warehouse.append_poll(
            table, df, self.stream, self.number, partition_by, compact_fn, roll_up
        )

    def merge(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append the rows whose ``keys`` no job or stream has written to ``table`` yet."""
        self.append(table, self.unseen(table, df, keys), partition_by)

    def merge_bulky(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Merge rows that are too large to copy into rollups. Only their keys are rolled up, in ``<table>_keys``."""
        batch_job_keys_df = self.warehouse.read(
            table, df.select(*keys).schema, polls=False
        )
        new_df = self._without(
            self.unseen(f"{table}_keys", df, keys), batch_job_keys_df, keys
        )
        self.append(table, new_df, partition_by, None, False)
        self.append(f"{table}_keys", new_df.select(*keys))

    def unseen(
        self, table: str, df: DataFrame, keys: Sequence[str], table_filter: str = "true"
    ) -> DataFrame:
        """Anti-join ``df`` on ``keys`` with the filtered ``table``. A small micro-batch does not shuffle the table."""
        return self._without(
            df, self.warehouse.read(table, df.schema).filter(table_filter), keys
        )

    def narrowed_to(self, df: DataFrame, id_column: str) -> "Poll":
        """Return a copy with a predicate on the integer IDs in ``df``, so that lookups skip all other stored rows.

        If there are too many IDs to list, e.g. when processing a backlog, lookups scan the stored keys instead.
        """
        ids = [row_id for (row_id,) in df.select(id_column).take(_MAX_LISTED_IDS + 1)]
        if len(ids) > _MAX_LISTED_IDS or None in ids:
            return self
        return replace(
            self,
            arrived=f"{id_column} IN ({', '.join(map(str, ids))})" if ids else "false",
        )

    def pinned(self, table: str, row_df: DataFrame) -> Row:
        """Persist one row of metadata for this micro-batch and return it. A replay returns the original row."""
        log_df = row_df.withColumns(
            {"stream": F.lit(self.stream), "poll": F.lit(self.number).cast("long")}
        )
        self.append(table, log_df)
        is_current_batch = (F.col("stream") == self.stream) & (
            F.col("poll") == self.number
        )
        return (
            self.warehouse.read(table, log_df.schema).filter(is_current_batch).first()
        )

    def _without(
        self, df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        if not existing_df.inputFiles():
            return df
        if self.arrived:
            matched_df = existing_df.filter(self.arrived)
        else:
            matched_df = join_lookup(
                existing_df, measured(df.select(*keys).distinct()), keys, "left_semi"
            )
        return join_lookup(df, measured(matched_df.select(*keys)), keys, "left_anti")


def start_polling(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    batch_handler: Callable[[DataFrame, Poll], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``batch_handler`` on each micro-batch. If ``trigger_interval`` is None, process available data and stop.

    For a stateful stream, ``batch_handler`` must materialize the batch: a replay may skip all its writes, and
    state is saved only for rows that were computed. Unless the session configures a state store provider, it is
    set to RocksDB so that state does not have to fit on the heap.
    """
    conf = stream_df.sparkSession.conf
    conf.set(_STATE_STORE_SETTING, conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, Poll(warehouse, stream_name, batch_id))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/stream_checkpoints/{stream_name}"
    ).start()


def start_upserting(
    aggregates_df: DataFrame,
    keys: Sequence[str],
    warehouse: Warehouse,
    table: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert the results of a streaming aggregation into ``table`` by ``keys``.

    Each micro-batch appends a new revision of the changed rows, so its cost does not grow with the table. Rollups keep
    only the latest revision of each row.
    """

    def upsert_batch(updates_df: DataFrame, poll: Poll) -> None:
        versioned_df = materialize(updates_df).withColumn(
            "revision", F.lit(poll.number).cast("long")
        )
        poll.append(
            table, versioned_df, (), lambda revisions_df: _latest(revisions_df, keys)
        )

    return start_polling(
        aggregates_df, warehouse, table, upsert_batch, trigger_interval, "update"
    )


def read_latest_revisions(
    warehouse: Warehouse, table: str, schema: str, keys: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key of a table maintained by ``start_upserting``."""
    return _latest(warehouse.read(table, f"{schema}, revision long"), keys).drop(
        "revision"
    )


def _latest(revisions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return first_per_group(revisions_df, keys, [F.desc("revision")])
