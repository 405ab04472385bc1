"""Register scalar UDFs for use in SQL queries.

Prefer SQL UDFs: Spark inlines them into generated code, whereas a Python UDF sends its input to a
worker process in Arrow batches.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf


def register_functions(spark: SparkSession) -> None:
    """Register all UDFs in this module."""
    register_sql_triple(spark)
    register_python_triple(spark)
    register_day_counts(spark)


def register_sql_function(
    spark: SparkSession, signature: str, returns: str, body: str
) -> None:
    """Register a session-scoped SQL UDF with a signature such as ``half(x DOUBLE)``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {returns} RETURN {body}"
    )


def register_sql_triple(spark: SparkSession) -> None:
    """Register ``triple_sql(n)``: exactly three times any 64-bit integer."""
    register_sql_function(
        spark, "triple_sql(n BIGINT)", "DECIMAL(38,0)", "3 * CAST(n AS DECIMAL(19,0))"
    )


def register_python_triple(spark: SparkSession) -> None:
    """Register ``triple_python(n)``: exactly three times any 64-bit integer."""

    # Nested functions are pickled by value, so workers do not need this package installed.
    @arrow_udf("decimal(38,0)")
    def triple(numbers: pa.Array) -> pa.Array:
        factor = pa.scalar(3, pa.decimal128(1, 0))
        return pc.multiply(numbers.cast(pa.decimal128(19, 0)), factor).cast(
            pa.decimal128(38, 0)
        )

    spark.udf.register("triple_python", triple)


def register_day_counts(spark: SparkSession) -> None:
    """Register SQL equivalents of the day-count functions in ``loadloom.functions.dates``.

    They are ``days_between(start, end, include_end)``, ``business_days(start, end, include_end)``
    and ``weekdays_until(start, end)``.
    """
    register_sql_function(
        spark,
        "days_between(first_day DATE, last_day DATE, include_end BOOLEAN)",
        "BIGINT",
        "datediff(last_day, first_day) + CAST(include_end AS BIGINT)",
    )
    register_sql_function(
        spark,
        "weekdays_until(first_day DATE, stop_day DATE)",
        "BIGINT",
        """
        if(stop_day < first_day, 0,
           5 * ((datediff(stop_day, first_day) + weekday(first_day)) DIV 7)
           + least(weekday(stop_day), 5) - least(weekday(first_day), 5))
        """,
    )
    register_sql_function(
        spark,
        "business_days(first_day DATE, last_day DATE, include_end BOOLEAN)",
        "BIGINT",
        "weekdays_until(first_day, date_add(last_day, 1)) - CAST(NOT include_end AS BIGINT)",
    )
