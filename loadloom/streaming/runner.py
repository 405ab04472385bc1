"""Start streaming queries that write micro-batches to warehouse tables.

Spark may replay a micro-batch after a failure. Handlers therefore pass the batch label to each
write to make it idempotent, and update a table only after writing all the tables derived from its
previous state.
"""

import logging
import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadloom.operators.joins import MAX_PUSHED_KEYS
from loadloom.scratch import scratch_released
from loadloom.session import apply_sql_defaults
from loadloom.tables.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, str], None]

_log = logging.getLogger(__name__)


def start_stream(
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its label when data arrives.

    The query polls for input every ``trigger_interval``. Without an interval, it processes all
    available data and stops, which suits scheduled jobs.
    """
    # Push down a small batch's keys to Parquet as individual values instead of a min/max range.
    pushdown_conf = {"spark.sql.parquet.pushdown.inFilterThreshold": MAX_PUSHED_KEYS}
    apply_sql_defaults(warehouse.spark, pushdown_conf)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_released():
            handler(batch_df, f"{name}-{batch_id}")

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {
            "processingTime": f"{trigger_interval // timedelta(milliseconds=1)} milliseconds"
        }
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.checkpoint(name))
        .trigger(**trigger)
        .start()
    )


def warn_if_slower(handler: BatchHandler, target_duration: timedelta) -> BatchHandler:
    """Wrap ``handler`` to log a warning when a batch takes longer than ``target_duration``."""

    def timed_handler(batch_df: DataFrame, label: str) -> None:
        start_time = time.monotonic()
        handler(batch_df, label)
        elapsed = timedelta(seconds=time.monotonic() - start_time)
        if elapsed > target_duration:
            _log.warning(
                "batch %s took %s, over its target of %s",
                label,
                elapsed,
                target_duration,
            )

    return timed_handler
