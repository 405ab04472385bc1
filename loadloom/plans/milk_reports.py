"""Pre- and post-update data quality checks for milking records, and centrifuge usage reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    percentile_approx,
    weekofyear,
)

from loadloom.functions.columns import exact_sum
from loadloom.functions.dates import minute_ordinal, week_start
from loadloom.functions.parsing import parse_timestamp
from loadloom.operators.intervals import count_points_within
from loadloom.operators.projection import with_columns_no_pushdown
from loadloom.plans import milk

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def milk_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten arbitrary records, scanning only as much of the table as needed."""
    return milk.read_milkings(spark, data_dir).select(*milk.FIELDS[:4]).limit(10)


def distinct_fat_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct fat strings and their parsed values to show what the update must handle."""
    raw_values_df = (
        milk.read_milkings(spark, data_dir).select("fat_percentage").distinct()
    )
    return raw_values_df.withColumn("fat_number", milk.number("fat_percentage"))


def milk_update_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both update steps, then count rows and null centrifuge metrics per ``task_used``."""
    updated_df = milk.enrich(milk.read_milkings(spark, data_dir), milk.REPORTED_RUNS[0])
    return updated_df.groupBy("task_used").agg(
        count("*").alias("row_count"),
        count_if(col("centrifuge_processing_time").isNull()).alias("without_minutes"),
        count_if(col("centrifuge_electricity_used").isNull()).alias("without_energy"),
    )


def farm_weekly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum centrifuge minutes and energy for skimmed milk per farm and calendar week."""
    milking_date = parse_timestamp(col("milking_datetime")).cast("date")
    derived_columns = {
        "week_start": week_start(milking_date),
        "minutes": milk.centrifuge_minutes(),
    }
    return (
        with_columns_no_pushdown(
            _read_skimmed_milkings(spark, data_dir), derived_columns
        )
        .dropna(subset="week_start")
        .groupBy(
            "farm_code", "week_start", weekofyear("week_start").alias("week_of_year")
        )
        .agg(
            count("*").alias("milking_count"),
            F.sum("minutes").alias("total_minutes"),
            exact_sum(milk.centrifuge_energy(col("minutes")), scale=2).alias(
                "total_energy"
            ),
        )
    )


def centrifuge_minutes_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p95 centrifuge durations per farm using mergeable quantile sketches."""
    runs_df = with_columns_no_pushdown(
        _read_skimmed_milkings(spark, data_dir), {"minutes": milk.centrifuge_minutes()}
    )
    quantiles = percentile_approx("minutes", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        runs_df.dropna(subset="minutes")
        .groupBy("farm_code")
        .agg(
            count("*").alias("run_count"),
            quantiles[0].alias("p50_minutes"),
            quantiles[1].alias("p95_minutes"),
        )
    )


def milkings_during_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the milkings that occurred on the same farm during each centrifuge run."""
    milkings_df = milk.read_milkings(spark, data_dir)

    def select_timestamps(**source_columns: str) -> DataFrame:
        parsed = {
            alias: parse_timestamp(col(source))
            for alias, source in source_columns.items()
        }
        return (
            with_columns_no_pushdown(milkings_df, parsed)
            .select("farm_code", *parsed)
            .dropna()
        )

    counts_df = count_points_within(
        intervals=select_timestamps(
            start="centrifuge_start_time", end="centrifuge_end_time"
        ),
        points=select_timestamps(at="milking_datetime"),
        within=["farm_code"],
        block_of=lambda timestamp: floor(minute_ordinal(timestamp) / 60),
    )
    return counts_df.toDF("farm_code", "run_start", "run_end", "milking_count")


def _read_skimmed_milkings(spark: SparkSession, data_dir: str) -> DataFrame:
    return milk.read_milkings(spark, data_dir).where(milk.is_skimmed())
