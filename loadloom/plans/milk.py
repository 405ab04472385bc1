"""Hourly update job for the milking records, which are stored as raw strings.

Whole milk (3 percent fat) is not centrifuged, so the first step sets its centrifuge columns to
null. The second derives processing minutes and energy use for all other milk. Each step tags the
rows it updates in ``task_used``.
"""

from datetime import UTC, datetime
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, max_by, row_number

from loadloom.functions.dates import minutes_between
from loadloom.functions.parsing import (
    is_full_match,
    parse_decimal,
    parse_integer,
    parse_timestamp,
)
from loadloom.literals import create_literal_df
from loadloom.operators.mutations import UpdateStep, apply_steps, count_changed
from loadloom.sources.csv import CsvFormat
from loadloom.sources.datasets import read_dataset
from loadloom.sources.multiline import scan_records
from loadloom.sources.stage import Stage
from loadloom.tables.warehouse import Warehouse

# File name pattern, CSV format and column order of the milking record files.
MILK_FILE_PATTERN = r".*milk_data.*[.]csv"
FORMAT = CsvFormat(skip_lines=1, quote='"')
FIELDS = (
    "milking_datetime",
    "cow_number",
    "fat_percentage",
    "farm_code",
    "centrifuge_start_time",
    "centrifuge_end_time",
    "centrifuge_kwph",
    "centrifuge_electricity_used",
    "centrifuge_processing_time",
    "task_used",
)
# Step names used to tag updated rows.
WHOLE_MILK_STEP = "whole_milk_updates_3"
SKIM_MILK_STEP = "skim_milk_updates_1or2"
WHOLE_MILK_FAT = 3
NUMBER_PATTERN = r"-?[0-9]{1,9}([.][0-9]{1,6})?"
MINUTES_PATTERN = r"-?[0-9]{1,10}"

TIME_ZONE = "Asia/Tokyo"
SUCCEEDED, FAILED = "SUCCEEDED", "FAILED"
REPORTED_RUNS = tuple(datetime(2024, 7, 1, hour, tzinfo=UTC) for hour in range(3))
_LOAD_LABEL_SEPARATOR = "-of_load_"
_ATTEMPT_COLUMNS = """
    scheduled_time TIMESTAMP, state STRING, started_at TIMESTAMP, completed_at TIMESTAMP,
    error STRING
"""


def number(col_name: str) -> Column:
    """Parse a string column as a decimal, returning null for invalid values."""
    return parse_decimal(col(col_name), "decimal(15,6)", NUMBER_PATTERN)


def is_skimmed() -> Column:
    """Return whether the fat percentage differs from that of whole milk; null if non-numeric."""
    return number("fat_percentage") != WHOLE_MILK_FAT


def centrifuge_minutes() -> Column:
    """Return the duration in minutes; negative if end precedes start, null if either is invalid."""
    return minutes_between(
        parse_timestamp(col("centrifuge_start_time")),
        parse_timestamp(col("centrifuge_end_time")),
    )


def centrifuge_energy(minutes: Column) -> Column:
    """Compute energy use to two decimals, multiplying before dividing to keep rounding exact."""
    return F.round(minutes.cast("decimal(11,0)") * number("centrifuge_kwph") / 60, 2)


def build_update_steps() -> list[UpdateStep]:
    """Build the two update steps in order. Rows without a numeric fat percentage match neither."""
    minutes = centrifuge_minutes()
    null_columns = {
        field: lit(None) for field in FIELDS if field.startswith("centrifuge_")
    }
    derived_columns = {
        "centrifuge_processing_time": minutes,
        "centrifuge_electricity_used": centrifuge_energy(minutes),
    }
    return [
        UpdateStep(WHOLE_MILK_STEP, ~is_skimmed(), null_columns),
        UpdateStep(SKIM_MILK_STEP, is_skimmed(), derived_columns),
    ]


def enrich(df: DataFrame, run_time: datetime, zone: str = TIME_ZONE) -> DataFrame:
    """Apply both update steps, tagging updated rows with ``run_time`` converted to ``zone``."""
    return apply_steps(
        df, build_update_steps(), "task_used", _format_local_time(run_time, zone)
    )


def filter_milk_records(df: DataFrame) -> DataFrame:
    """Select ``FIELDS`` from the rows whose ``file_name`` matches ``MILK_FILE_PATTERN``."""
    return df.where(is_full_match(col("file_name"), MILK_FILE_PATTERN)).select(*FIELDS)


def read_milk_files(stage: Stage) -> DataFrame:
    """Read ``FIELDS`` from the staged milk CSV files, skipping their headers."""
    return scan_records(stage.matching(MILK_FILE_PATTERN), FORMAT, FIELDS).select(
        *FIELDS
    )


def read_milkings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``milkings`` dataset, excluding records from unrelated files."""
    return filter_milk_records(read_dataset(spark, data_dir, "milkings"))


class MilkJob:
    """Job that updates the ``milkings`` table and records a step audit and attempt history."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self.milkings = warehouse.table("milkings")
        self._audit = warehouse.table("milk_step_audit")
        self._attempts = warehouse.table("milk_attempts")

    def load(self, df: DataFrame) -> None:
        """Create or replace the ``milkings`` table."""
        self.milkings.replace(df)

    def run(self, run_time: datetime, zone: str = TIME_ZONE) -> None:
        """Attempt the update once and record the outcome. The caller is responsible for retries.

        Runs are idempotent per run time and source load: a retry only completes unfinished work,
        while the same run time after a new load updates the newly loaded rows.
        """
        local_time = _format_local_time(run_time, zone)
        started_at = datetime.now(UTC)

        def record_attempt(state: str, error: str | None = None) -> None:
            attempt = (run_time, state, started_at, datetime.now(UTC), error)
            self._attempts.append(
                create_literal_df(self._spark, [attempt], _ATTEMPT_COLUMNS)
            )

        try:
            self._update(run_time, local_time)
        except Exception as error:
            record_attempt(FAILED, f"{type(error).__name__}: {error}")
            raise
        record_attempt(SUCCEEDED)

    def stamps(self) -> DataFrame:
        """Return the table's row count and total processing minutes per ``task_used``."""
        minutes = parse_integer(
            col("centrifuge_processing_time"), pattern=MINUTES_PATTERN
        )
        by_task = self.milkings.read().groupBy("task_used")
        return by_task.agg(
            count("*").alias("row_count"), F.sum(minutes).alias("total_minutes")
        )

    def step_audit(self) -> DataFrame:
        """Return updated row counts per step for each run's latest load, newest run first."""
        by_step = self._audit.read().groupBy("scheduled_time", "step_no", "step")
        latest_df = by_step.agg(
            *(max_by(c, "load").alias(c) for c in ("run_time", "row_count"))
        )
        window = Window.orderBy(desc("scheduled_time"), desc("step_no"))
        position = row_number().over(window).cast("bigint").alias("position")
        return latest_df.select(position, "run_time", "step", "row_count")

    def history(self) -> DataFrame:
        """Return every attempt with its number, state, timestamps and error, newest first."""
        window = Window.partitionBy("scheduled_time").orderBy("started_at")
        attempts_df = self._attempts.read().withColumn(
            "attempt", row_number().over(window)
        )
        return attempts_df.orderBy(desc("scheduled_time"), desc("started_at"))

    def _update(self, run_time: datetime, local_time: str) -> None:
        last_write = self.milkings.write_of(self.milkings.parts()[-1].version)
        steps = build_update_steps()
        load_version = int(
            last_write.label.partition(_LOAD_LABEL_SEPARATOR)[2] or last_write.version
        )
        label = f"run-{run_time.astimezone(UTC):%Y%m%dT%H%M%S}{_LOAD_LABEL_SEPARATOR}{load_version}"
        # A previous attempt may have committed the rows but failed before writing the audit.
        existing_write = self.milkings.find(label)
        before_df = self.milkings.read(
            existing_write.version - 1 if existing_write else None
        )
        write_fn = (
            None if existing_write else partial(self.milkings.replace, label=label)
        )
        metadata = {
            "scheduled_time": run_time,
            "run_time": local_time,
            "load": load_version,
        }
        counts_df = count_changed(before_df, steps, "task_used", local_time, write_fn)
        self._audit.append(
            counts_df.withColumns({k: lit(v) for k, v in metadata.items()}), label
        )


def _format_local_time(run_time: datetime, zone: str) -> str:
    if run_time.tzinfo is None:
        raise ValueError("the run time needs a time zone")
    return f"{run_time.astimezone(ZoneInfo(zone)):%Y-%m-%d %H:%M:%S}"


def _run_job(
    spark: SparkSession, data_dir: str, run_times: tuple[datetime, ...]
) -> MilkJob:
    job = MilkJob(Warehouse.scratch(spark))
    job.load(read_milkings(spark, data_dir))
    for run_time in run_times:
        job.run(run_time)
    return job


def milk_enrich_in_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the milking records, run the update once and return the stored table."""
    return _run_job(spark, data_dir, REPORTED_RUNS[:1]).milkings.read()


def milk_step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three consecutive hourly updates and return the number of rows each step updated."""
    return _run_job(spark, data_dir, REPORTED_RUNS).step_audit()


def milk_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three consecutive hourly updates and return the attempt history."""
    return _run_job(spark, data_dir, REPORTED_RUNS).history()
