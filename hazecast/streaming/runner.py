"""Runner for ``foreachBatch`` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hazecast.sources.scratch import temporary_pins
from hazecast.sources.table import Table

_BEFORE_FIRST_BATCH = -1


def run_foreach_batch(
    target_table: Table,
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Call ``batch_fn(batch_df, batch_id)`` for each micro-batch, then read ``target_table``.

    The streaming checkpoint is stored in ``<output>/checkpoint``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_pins():
            batch_fn(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target_table.version:
        # No data has arrived yet, so process an empty batch to create the tables.
        process_batch(
            target_table.spark.createDataFrame([], stream_df.schema),
            _BEFORE_FIRST_BATCH,
        )
    return target_table.read()
