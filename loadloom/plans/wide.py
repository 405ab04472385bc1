"""Jobs that process a wide table of 100 integer columns without listing each column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from loadloom.functions.columns import exact_sum
from loadloom.operators.profile import estimate_distinct_counts, profile_randomness
from loadloom.operators.projection import column_at, group_by_all, star
from loadloom.sources.datasets import read_dataset
from loadloom.sources.generate import generate_random_integers
from loadloom.tables.warehouse import Warehouse

WIDTH = 100
MEASURES = ("c99", "c100")


def create_random_table(warehouse: Warehouse, row_count: int, seed: int) -> DataFrame:
    """Create or replace ``random_wide``, a table of random bigints for load tests."""
    table = warehouse.table("random_wide")
    table.replace(generate_random_integers(warehouse.spark, row_count, WIDTH, seed))
    return table.read()


def random_wide_table(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate a random table with the row count of ``wide_facts`` and profile each column."""
    row_count = _read_facts(spark, data_dir).count()
    return profile_randomness(
        create_random_table(Warehouse.scratch(spark), row_count, seed)
    )


def wide_sum_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group by the first three columns and sum the last, referencing each by position."""
    facts = _read_facts(spark, data_dir)
    return facts.groupBy(*(column_at(facts, position) for position in (1, 2, 3))).agg(
        count("*").alias("row_count"),
        exact_sum(column_at(facts, WIDTH)).alias("sum_c100"),
    )


def wide_sum_by_all_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group by all 98 non-measure columns and sum the last column."""
    total = exact_sum(col("c100")).alias("sum_c100")
    return group_by_all(_read_facts(spark, data_dir), MEASURES, total)


def wide_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename two columns in place, prepending the originals for backward compatibility."""
    facts = _read_facts(spark, data_dir)
    return facts.select(
        "c1", "c2", *star(facts, rename={"c1": "rename_c1", "c2": "rename_c2"})
    )


def wide_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to identify useful grouping keys."""
    return estimate_distinct_counts(_read_facts(spark, data_dir))


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "wide_facts")
