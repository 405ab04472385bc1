"""Build a date dimension and use it to count business days."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    get,
    greatest,
    inline,
    least,
    lit,
    monthname,
    struct,
    weekofyear,
    when,
    year,
)

from loadloom.functions.registry import register_sql_function
from loadloom.operators.ordered_lists import collect_sorted
from loadloom.operators.projection import with_columns_no_pushdown
from loadloom.scratch import materialize

# Default calendar range: 2020-01-01 to 2120-03-16.
FIRST_DAY = date(2020, 1, 1)
DAY_COUNT = 36_600
SUNDAY, SATURDAY = 0, 6


def build_date_dimension(
    spark: SparkSession, first_day: date = FIRST_DAY, day_count: int = DAY_COUNT
) -> DataFrame:
    """Return one row per day. ``day_of_week`` starts at 0 for Sunday, and weeks are ISO weeks."""
    day = date_add(lit(first_day.isoformat()).cast("date"), col("id").cast("int"))
    return spark.range(day_count, numPartitions=1).select(
        day.alias("date"),
        year(day).alias("year"),
        monthname(day).alias("month"),
        date_format(day, "MMMM").alias("full_month_name"),
        dayofmonth(day).alias("day_of_month"),
        (dayofweek(day) - 1).alias("day_of_week"),
        weekofyear(day).alias("week_of_year"),
        dayofyear(day).alias("date_of_year"),
    )


def is_weekday() -> Column:
    """Return whether a date dimension row falls on Monday through Friday."""
    return ~col("day_of_week").isin(SUNDAY, SATURDAY)


def with_holidays(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday`` to a date dimension, ignoring duplicate ``holiday_date`` values."""
    holiday_flags_df = holidays.select(
        col("holiday_date").alias("date"), lit(True).alias("is_holiday")
    )
    return days.join(holiday_flags_df.distinct(), "date", "left").fillna(
        {"is_holiday": False}
    )


class Calendar:
    """Business day calculations over a date dimension. Dates outside it are never counted.

    ``is_working_day`` is a predicate on the dimension's rows, so it can also exclude holidays if
    there is a holiday column. The dimension must have one row per day and no gaps. It stays small
    regardless of data volume, so its running totals can safely be computed in a single task.
    """

    def __init__(self, days: DataFrame, is_working_day: Column | None = None) -> None:
        is_working = is_weekday() if is_working_day is None else is_working_day
        self._days = days.select(
            "date", when(is_working, 1).otherwise(0).alias("working")
        )
        self._first = days.agg(F.min("date")).scalar()
        self._last = days.agg(F.max("date")).scalar()

    def business_days(
        self, start: Column, end: Column, include_end: Column | bool
    ) -> Column:
        """Count business days in ``[start, end]``, subtracting one if ``include_end`` is false.

        Each row needs two lookups in the calendar's running count, regardless of interval length.
        """
        prefix_sums = self._running_counts().select("before").scalar()
        clipped_start, clipped_end = self._clip(start, end)
        count_through_end = get(prefix_sums, datediff(clipped_end, self._first) + 1)
        count_before_start = get(prefix_sums, datediff(clipped_start, self._first))
        count = when(
            clipped_start <= clipped_end, count_through_end - count_before_start
        ).otherwise(0)
        has_both_dates = start.isNotNull() & end.isNotNull()
        return when(has_both_dates, count + lit(include_end).cast("bigint") - 1)

    def register(self, name: str) -> None:
        """Register ``business_days`` as session SQL function ``name(start, end, include_end)``."""
        view = f"{name}_calendar"
        materialize(self._running_counts()).createOrReplaceTempView(view)

        def count_before_sql(day: str) -> str:
            index = f"datediff({day}, (SELECT first FROM {view}))"
            max_index = f"(SELECT size(before) - 1 FROM {view})"
            return (
                f"(SELECT before FROM {view})[least(greatest({index}, 0), {max_index})]"
            )

        count = f"greatest({count_before_sql('date_add(last_day, 1)')} - {count_before_sql('first_day')}, 0)"
        register_sql_function(
            self._days.sparkSession,
            f"{name}(first_day DATE, last_day DATE, include_end BOOLEAN)",
            "BIGINT",
            f"if(first_day IS NULL OR last_day IS NULL, NULL, {count} - int(NOT include_end))",
        )

    def spans_per_day(self, spans: DataFrame, start: str, end: str) -> DataFrame:
        """Return the ``working`` flag and ``open_spans`` and ``new_spans`` counts per ``date``.

        Each span emits +1 on its first day in the calendar and -1 on the day after its last, so
        partial aggregation reduces the spans to two counts per day before the shuffle.
        """
        bounds = {"_start": col(start), "_end": col(end)}
        non_null_df = with_columns_no_pushdown(spans, bounds).dropna(
            subset=list(bounds)
        )
        clipped_df = non_null_df.select(*self._clip(*map(col, bounds))).toDF(
            "first", "last"
        )
        boundary_events = array(
            struct(col("first").alias("date"), lit(1).alias("step")),
            struct(date_add("last", 1).alias("date"), lit(-1).alias("step")),
        )
        daily_deltas_df = (
            clipped_df.where(col("first") <= col("last"))
            .select(inline(boundary_events))
            .groupBy("date")
            .agg(
                F.sum("step").alias("step"),
                count_if(col("step") > 0).alias("new_spans"),
            )
        )
        return (
            self._days.join(daily_deltas_df, "date", "left")
            .fillna(0, ["step", "new_spans"])
            .withColumn("open_spans", F.sum("step").over(_cumulative_date_window()))
            .drop("step")
        )

    def _running_counts(self) -> DataFrame:
        """Return a single row with the ``first`` date and the prefix sum array ``before``.

        The array holds the number of business days before each date, followed by the total.
        """
        cumulative_df = self._days.withColumn(
            "through", F.sum("working").over(_cumulative_date_window())
        )
        prefix_sums = concat(
            array(lit(0).cast("bigint")), collect_sorted(col("through"), ["date"])
        )
        return cumulative_df.agg(
            F.min("date").alias("first"), prefix_sums.alias("before")
        )

    def _clip(self, start: Column, end: Column) -> tuple[Column, Column]:
        return greatest(start, self._first), least(end, self._last)


def _cumulative_date_window() -> WindowSpec:
    return Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
