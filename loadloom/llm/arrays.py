"""Array expressions with no built-in Spark equivalent."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it."""
    return transform(array(value), lambda x: body(x))[0]


def running_totals(
    numbers: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute inclusive prefix sums in O(log n) passes, each adding a shifted copy of the array."""

    def add_shifted(totals: Column, step: Column) -> Column:
        shift = call_function("shiftleft", lit(1), step)
        return transform(
            totals,
            lambda x, i: when(i < shift, x).otherwise(combine(totals[i - shift], x)),
        )

    def compute_prefix_sums(values: Column) -> Column:
        last_step = floor(log2(greatest(size(values), lit(1)))).cast("int")
        return aggregate(sequence(lit(0), last_step), values, add_shifted)

    return let(numbers, compute_prefix_sums)
