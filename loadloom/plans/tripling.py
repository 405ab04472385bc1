"""Queries that call a registered SQL UDF and Python UDF by name."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.functions.registry import register_python_triple, register_sql_triple
from loadloom.sources.datasets import read_dataset
from loadloom.sources.generate import generate_sequence
from loadloom.tables.catalog import create_session_table


def triple_generated_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both UDFs by tripling the integers from 1 to the sales row count."""
    row_count = read_dataset(spark, data_dir, "staff_sales").count()
    create_session_table(
        generate_sequence(spark, row_count, "start_int"), "generated_numbers"
    )
    register_sql_triple(spark)
    register_python_triple(spark)
    return spark.sql("""
        SELECT start_int,
               CAST(triple_sql(start_int) AS BIGINT) AS times_three_sql,
               CAST(triple_python(start_int) AS BIGINT) AS times_three_python
        FROM generated_numbers
        """)


def triple_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the SQL UDF in an aggregation over integers spanning the full 64-bit range."""
    register_sql_triple(spark)
    return spark.sql(
        """
        SELECT c1, count(triple_sql(c100)) AS tripled_count, sum(triple_sql(c100)) AS tripled_sum
        FROM {facts}
        GROUP BY c1
        """,
        facts=read_dataset(spark, data_dir, "wide_facts"),
    )


def triple_python_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the Python UDF to every row, including nulls and extreme values."""
    register_python_triple(spark)
    return spark.sql(
        "SELECT c100 AS start_int, triple_python(c100) AS times_three FROM {facts}",
        facts=read_dataset(spark, data_dir, "wide_facts"),
    )
