"""Column helpers for identifier quoting, null-safe conditions and exact sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, without treating dots as struct field access."""
    return col(quoted(name))


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false, so that it is safe to negate."""
    return condition.eqNullSafe(True)


def exact_sum(values: Column, scale: int = 0) -> Column:
    """Sum the values as 38-digit decimals to avoid 64-bit integer overflow."""
    return F.sum(values.cast(f"decimal(38,{scale})"))
