"""Exactly-once publishing of micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockline.errors import DocklineError
from dockline.session import scratch_scope, session_settings
from dockline.sources import files
from dockline.sources.releases import BATCH_ID, Draft, Release, current_release

BATCHES_BETWEEN_COMPACTIONS = 25

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def publish_batches(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, Draft], None],
    every: str | None = None,
    *,
    tidy: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    announce: Callable[[Release], None] | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each micro-batch and publishes a release in ``output_dir``.

    Spark replays its last batch after a restart. Each release records its batch ID, so a replay
    is skipped if the batch was already published. ``every`` is the trigger interval, such as
    "1 minute". If it is omitted, the query processes all available data and stops.

    ``tidy`` maps table names to transformations applied during compaction, and ``announce``
    is called with each release. A batch's scratch space is freed when the batch ends.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = f"{output_dir}/_checkpoint"
    if current_release(spark, output_dir).number and not files.exists(
        spark, checkpoint_dir
    ):
        raise DocklineError(
            f"{output_dir} holds tables but no stream checkpoint. Stream into a new folder."
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        release = current_release(batch_df.sparkSession, output_dir)
        if release.notes.get(BATCH_ID) == batch_id:
            # Upstream stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            draft = release.draft(by_stream=True)
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df, draft)
            if draft.number % BATCHES_BETWEEN_COMPACTIONS == 0:
                for table in list(draft.entries):
                    draft.compact(table, (tidy or {}).get(table))
            release = draft.publish(**{BATCH_ID: batch_id})
        if announce:
            announce(release)

    settings = {
        # By default Spark lists a batch's files with one task per file, which costs far more than reading small files.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        # There is no watermark to evict state, so store it on disk instead of on the heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # The query copies the session settings when it starts.
    with session_settings(spark, settings):
        return (
            stream_df.writeStream.foreachBatch(publish_batch)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint_dir)
        )
