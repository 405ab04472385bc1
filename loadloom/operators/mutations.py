"""SQL-style UPDATE and DELETE as DataFrame transformations."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from loadloom.functions.columns import is_true, named
from loadloom.literals import create_literal_df


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows matching ``condition``, preserving types. Expressions use pre-update values."""
    types = {field.name: field.dataType for field in df.schema}
    unknown_cols = [name for name in assignments if name not in types]
    if unknown_cols:
        raise ValueError(f"no such column: {', '.join(unknown_cols)}")
    updated_cols = {
        name: when(col("_matches"), value.cast(types[name])).otherwise(named(name))
        for name, value in assignments.items()
    }
    return (
        df.withColumn("_matches", condition).withColumns(updated_cols).drop("_matches")
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where ``condition`` is true, keeping those where it is null."""
    return df.where(~is_true(condition))


@dataclass(frozen=True)
class UpdateStep:
    """One named step in a sequence of updates."""

    name: str
    condition: Column
    assignments: Mapping[str, Column]

    def stamp(self, run_time: str) -> str:
        """Return the audit stamp written to the rows that this step updates in a run."""
        return f"{self.name}at{run_time}"


def apply_steps(
    df: DataFrame, steps: Sequence[UpdateStep], stamp_column: str, run_time: str
) -> DataFrame:
    """Apply each step to the previous step's output, writing an audit stamp to updated rows.

    All steps run in a single scan. Saved with one write, the result cannot contain a later step's
    changes if an earlier step fails.
    """
    for step in steps:
        assignments = {**step.assignments, stamp_column: lit(step.stamp(run_time))}
        df = update_where(df, step.condition, assignments)
    return df


def count_changed(
    df: DataFrame,
    steps: Sequence[UpdateStep],
    stamp_column: str,
    run_time: str,
    write_fn: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Return ``step_no``, ``step`` and the affected ``row_count`` for each step applied to ``df``.

    Each condition is evaluated after the earlier steps and before its own step's update.

    ``write_fn``, if given, receives the updated DataFrame and must write all of it before
    returning. The counts are then observed during that write, avoiding a separate scan.
    """
    counts, flags = [], []
    for step_no, step in enumerate(steps, start=1):
        flag = f"_changed_by_{step_no}"
        flagged_df = df.withColumn(flag, step.condition)
        df = apply_steps(
            flagged_df, [replace(step, condition=col(flag))], stamp_column, run_time
        )
        counts.append(struct(lit(step_no), lit(step.name), count_if(flag)))
        flags.append(flag)
    if write_fn is None:
        counts_df = df.agg(array(*counts).alias("counts"))
        return counts_df.select(inline("counts").alias("step_no", "step", "row_count"))
    observation = Observation()
    write_fn(df.observe(observation, array(*counts).alias("counts")).drop(*flags))
    schema = "step_no INT, step STRING, row_count BIGINT"
    return create_literal_df(df.sparkSession, observation.get["counts"], schema)
