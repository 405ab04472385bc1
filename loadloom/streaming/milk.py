"""Enrich milking records as they arrive and maintain running totals of centrifuge usage."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from loadloom.functions.columns import exact_sum
from loadloom.plans import milk
from loadloom.streaming.runner import start_stream
from loadloom.tables.totals import add_to_totals
from loadloom.tables.warehouse import Warehouse

RECORD_SCHEMA = ", ".join(f"{name} STRING" for name in ("file_name", *milk.FIELDS))
ENRICHED = "streamed_milkings"
TOTALS = "farm_step_totals"

_TOTALS_COLUMNS = """
    farm_code STRING, step STRING,
    row_count BIGINT, total_minutes BIGINT, total_energy DECIMAL(38,2)
"""


def start_enrichment(
    records: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
    time_zone: str = milk.TIME_ZONE,
) -> StreamingQuery:
    """Enrich and timestamp a ``RECORD_SCHEMA`` stream, append it to ``ENRICHED`` and update totals.

    Late records are never dropped, as ``TOTALS`` is grouped by farm and step, not by time window.
    """
    enriched_table = warehouse.table(ENRICHED)
    totals = warehouse.table(TOTALS).declare(_TOTALS_COLUMNS)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        write = enriched_table.append(
            milk.enrich(batch_df, datetime.now(UTC), time_zone), label
        )
        add_to_totals(
            totals,
            _aggregate_usage(enriched_table.rows_of([write])),
            ["farm_code", "step"],
            label,
        )

    return start_stream(
        "milk_enrichment",
        milk.filter_milk_records(records),
        process_batch,
        warehouse,
        trigger_interval,
    )


def _aggregate_usage(enriched_df: DataFrame) -> DataFrame:
    step = when(milk.is_skimmed(), milk.SKIM_MILK_STEP).otherwise(milk.WHOLE_MILK_STEP)
    return (
        enriched_df.where(milk.is_skimmed().isNotNull())
        .groupBy("farm_code", step.alias("step"))
        .agg(
            count("*").alias("row_count"),
            F.sum(col("centrifuge_processing_time").cast("bigint")).alias(
                "total_minutes"
            ),
            exact_sum(col("centrifuge_electricity_used"), scale=2).alias(
                "total_energy"
            ),
        )
    )
