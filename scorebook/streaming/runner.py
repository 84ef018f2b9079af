"""Start streaming queries that checkpoint to the warehouse, so that they can resume after a restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scorebook.sinks.warehouse import Warehouse
from scorebook.storage import scratch_scope


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its id to ``write_batch``, then releases its scratch data.

    After a crash the last batch is replayed with the same id, so ``write_batch`` must be idempotent.
    The query runs every ``trigger_interval``; if unset, it processes the available data and stops.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(run_batch)
    writer = writer.option(
        "checkpointLocation", f"{warehouse.path('_progress')}/{name}"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
