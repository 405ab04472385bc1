"""Table-level and column-level profiling statistics for data quality checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    posexplode_outer,
    struct,
)

from loadloom.functions.columns import named, quoted
from loadloom.operators.projection import union_all

# 2^14 HyperLogLog buckets give a standard error of 0.8 percent.
SKETCH_BITS = 14


def summarize_tables(
    tables: Mapping[str, DataFrame], label: str, *aggregates: Column
) -> DataFrame:
    """Return one row of aggregates per table, even if empty, with its name in column ``label``."""
    return union_all(
        [df.agg(lit(n).alias(label), *aggregates) for n, df in tables.items()]
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact ``null_count`` and a ``distinct_estimate`` of non-null values.

    The table is scanned once, and each task shuffles one sketch per column.
    """

    def build_stats(name: str) -> Column:
        hashed = expr(f"nvl2({quoted(name)}, xxhash64({quoted(name)}), NULL)")
        return struct(
            lit(name).alias("column_name"),
            count_if(named(name).isNull()).alias("null_count"),
            hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )

    return df.agg(array(*map(build_stats, df.columns)).alias("all")).select(
        inline("all")
    )


def profile_randomness(df: DataFrame) -> DataFrame:
    """Count rows, nulls, negatives and values equal to the next column's for each integer column.

    The last column is compared with the first. Columns are unpivoted and aggregated by position,
    since hundreds of separate aggregates would exceed Spark's codegen limits.
    """
    arrays = df.select(array(*map(quoted, df.columns)).alias("row"))
    unpivoted = arrays.select("row", posexplode_outer("row").alias("position", "value"))
    value = col("value")
    next_value = get("row", (col("position") + 1) % len(df.columns))
    counts = unpivoted.groupBy("position").agg(
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        count_if(value < 0).alias("negative_count"),
        count_if(value == next_value).alias("equal_next_count"),
    )
    column_names = df.sparkSession.tvf.posexplode(lit(df.columns)).toDF(
        "position", "column_name"
    )
    return column_names.join(counts, "position", "left").drop("position").fillna(0)
