"""Start a streaming query that writes its micro-batches to a workspace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jobatlas.plans.workspace import Workspace
from jobatlas.session import get_local_settings, set_defaults
from jobatlas.sources.scratch import scratch_scope

# State never expires, so store it on disk in RocksDB rather than on the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, with a tag that is stable across replays.

    The query processes all available data and stops, unless ``every`` sets a trigger interval
    (such as '5 minutes'). On restart, it resumes from its checkpoint in the workspace.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(workspace.spark):
            write_batch(batch_df, f"{name}-{batch_id}")

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", workspace.checkpoint(name))
        .foreachBatch(run_batch)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )

    # A query copies the session config when it starts, so the added settings can be unset afterwards.
    spark = workspace.spark
    added_settings = set_defaults(spark, _STATE_SETTINGS | get_local_settings(spark))
    try:
        return writer.start()
    finally:
        for setting in added_settings:
            spark.conf.unset(setting)
