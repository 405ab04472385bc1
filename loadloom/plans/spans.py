"""Reload history and day counts for a table of date spans with no primary key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, trunc

from loadloom.functions import dates
from loadloom.functions.parsing import parse_date
from loadloom.functions.registry import register_day_counts
from loadloom.operators.calendar import (
    Calendar,
    build_date_dimension,
    is_weekday,
    with_holidays,
)
from loadloom.operators.keyless import diff_multisets, build_rollback_commit, rows_as_of
from loadloom.sources.datasets import read_dataset
from loadloom.tables.warehouse import Warehouse

SNAPSHOT_COMMIT = 20
DATE_COLUMNS = ("start_date", "end_date")


def read_span_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the operation log, parsing both supported date formats. Invalid dates become null."""
    parsed_dates = [parse_date(col(name)).alias(name) for name in DATE_COLUMNS]
    return read_dataset(spark, data_dir, "span_log").select(
        "commit_no", "op", "span_id", *parsed_dates
    )


def truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all inserts and truncates; earlier snapshots remain readable in the history table."""
    history = Warehouse.scratch(spark).table("span_history")
    history.append(read_span_log(spark, data_dir))
    return rows_as_of(history.read())


def restored_span_day_counts(
    spark: SparkSession, data_dir: str, commit: int = SNAPSHOT_COMMIT
) -> DataFrame:
    """Restore the table to ``commit``, then count each span's days with and without its end date.

    Columns ending in 1 count all days; those ending in 2 count weekdays in the date dimension.
    """
    warehouse = Warehouse.scratch(spark)
    history = warehouse.table("span_history")
    date_dim = warehouse.table("date_dimension")
    history.append(read_span_log(spark, data_dir))
    history.append(build_rollback_commit(history.read(), commit))
    date_dim.replace(build_date_dimension(spark))
    calendar, (start, end) = Calendar(date_dim.read()), map(col, DATE_COLUMNS)
    return rows_as_of(history.read()).withColumns(
        {
            "including1": dates.days_between(start, end, include_end=True),
            "excluding1": dates.days_between(start, end, include_end=False),
            "including2": calendar.business_days(start, end, include_end=True),
            "excluding2": calendar.business_days(start, end, include_end=False),
        }
    )


def keyless_span_changes(
    spark: SparkSession, data_dir: str, commit: int = SNAPSHOT_COMMIT
) -> DataFrame:
    """Return the net number of copies of each row inserted or deleted since ``commit``."""
    log = read_span_log(spark, data_dir)
    return diff_multisets(rows_as_of(log, commit), rows_as_of(log))


def span_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calendar days of every span ever inserted, with and without its end date."""
    register_day_counts(spark)
    return _read_inserted_spans(spark, data_dir).selectExpr(
        "*",
        "days_between(start_date, end_date, true) AS including",
        "days_between(start_date, end_date, false) AS excluding",
    )


def span_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weekdays of every span ever inserted, in any year and without a calendar table."""
    register_day_counts(spark)
    return _read_inserted_spans(spark, data_dir).selectExpr(
        "*",
        "business_days(start_date, end_date, true) AS including",
        "business_days(start_date, end_date, false) AS excluding",
        "weekdays_until(start_date, end_date) AS half_open",
    )


def business_days_with_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each span's business days and weekday holidays in SQL, using a calendar table."""
    date_dim = Warehouse.scratch(spark).table("calendar")
    date_dim.replace(
        with_holidays(
            build_date_dimension(spark), read_dataset(spark, data_dir, "holidays")
        )
    )
    Calendar(date_dim.read(), is_weekday() & ~col("is_holiday")).register(
        "working_days"
    )
    Calendar(date_dim.read(), is_weekday() & col("is_holiday")).register(
        "weekday_holidays"
    )
    return spark.sql(
        """
        SELECT *, working_days(start_date, end_date, true) AS including,
               working_days(start_date, end_date, false) AS excluding,
               weekday_holidays(start_date, end_date, true) AS holiday_count
        FROM {spans}
        """,
        spans=_read_inserted_spans(spark, data_dir),
    )


def business_days_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spans overlapping each calendar month and sum their weekdays in that month."""
    daily_counts = Calendar(build_date_dimension(spark)).spans_per_day(
        _read_inserted_spans(spark, data_dir), *DATE_COLUMNS
    )
    carryover_count = min_by(col("open_spans") - col("new_spans"), "date")
    return daily_counts.groupBy(trunc("date", "month").alias("month_start")).agg(
        (carryover_count + F.sum("new_spans")).alias("span_count"),
        F.sum(col("open_spans") * col("working")).alias("business_days"),
    )


def open_spans_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with daily counts of open and newly started spans."""
    date_dim = build_date_dimension(spark)
    daily_counts = Calendar(date_dim).spans_per_day(
        _read_inserted_spans(spark, data_dir), *DATE_COLUMNS
    )
    return date_dim.join(daily_counts, "date").select(
        *date_dim.columns, "open_spans", "new_spans"
    )


def _read_inserted_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_span_log(spark, data_dir)
        .where(col("op") == "insert")
        .drop("commit_no", "op")
    )
