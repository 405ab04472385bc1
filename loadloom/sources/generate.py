"""Synthetic data generators."""

from pyspark.sql import DataFrame, SparkSession


def generate_sequence(
    spark: SparkSession, row_count: int, column_name: str
) -> DataFrame:
    """Generate the consecutive integers 1 to ``row_count`` in parallel."""
    return spark.range(1, row_count + 1).toDF(column_name)


def generate_random_integers(
    spark: SparkSession, row_count: int, column_count: int, seed: int
) -> DataFrame:
    """Generate columns c1 to c<column_count> of uniformly distributed 64-bit integers.

    Values are hashes of the seed, column and row, so they are deterministic regardless of
    partitioning or task retries.
    """
    return spark.range(row_count).selectExpr(
        *(
            f"CAST(xxhash64({seed:d}L, {n}, id) AS BIGINT) AS c{n}"
            for n in range(1, column_count + 1)
        )
    )
