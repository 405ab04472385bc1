"""Validate rows against a target schema: column names, types, lengths, nullability and key.

The schema is a ``StructType``, most easily built with
``StructType.fromDDL("id BIGINT NOT NULL, flavour VARCHAR(15)")``.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    first,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from loadloom.functions import parsing
from loadloom.functions.columns import named
from loadloom.functions.variants import to_json_object
from loadloom.operators.projection import with_columns_no_pushdown

_PATTERN_METADATA_KEY = "pattern"
_VIOLATION_TYPE = "STRUCT<column_name: STRING, problem: STRING, found_length: INT>"


class ValidationResult(NamedTuple):
    """Accepted rows cast to the schema, and rejected rows left uncast with their violations."""

    accepted: DataFrame
    rejected: DataFrame


def with_patterns(schema: StructType, **patterns: str) -> StructType:
    """Return the schema with stricter parsing regexes attached to the given numeric columns."""

    def attach_pattern(field: StructField) -> StructField:
        extra = (
            {_PATTERN_METADATA_KEY: patterns[field.name]}
            if field.name in patterns
            else {}
        )
        return StructField(
            field.name, field.dataType, field.nullable, field.metadata | extra
        )

    return StructType([attach_pattern(field) for field in schema])


def align_to_schema(
    df: DataFrame, schema: StructType, case_sensitive: bool = False
) -> DataFrame:
    """Select the schema's columns from ``df`` in schema order, without casting them.

    Extra columns are dropped and missing columns are filled with nulls. Raises ``ValueError`` if
    multiple source columns match the same target column.
    """
    normalize = str if case_sensitive else str.lower
    # Rename by position to distinguish names that Spark's resolver would treat as ambiguous.
    positional_df = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    columns = []
    for field in schema:
        matches = [
            i
            for i, name in enumerate(df.columns)
            if normalize(name) == normalize(field.name)
        ]
        if len(matches) > 1:
            names = ", ".join(df.columns[position] for position in matches)
            raise ValueError(f"columns {names} all match {field.name}")
        fallback = lit(None).cast(_storage_type(field))
        columns.append(
            (col(f"_{matches[0]}") if matches else fallback).alias(field.name)
        )
    return positional_df.select(*columns)


def cast_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the schema and add each row's first ``violation``, or null if it is valid.

    A violation has a ``column_name``, a ``problem`` and, where applicable, a ``found_length``. The
    problem is 'missing', 'too_long', or 'bad' for a value that cannot be cast to the column's type.
    Columns outside the schema, such as lineage columns, pass through.
    """
    prepared_df, casts, violations = _build_casts_and_violations(df, schema)
    return prepared_df.withColumns({**casts, "violation": coalesce(*violations)}).drop(
        "_typed"
    )


def cast_or_fail(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the schema, failing the job on the first invalid row."""
    error = raise_error(concat(lit("row refused: "), to_json("violation")))
    assert_valid = when(col("violation").isNull(), True).otherwise(error)
    return cast_rows(df, schema).where(assert_valid).drop("violation")


def validate_rows(df: DataFrame, schema: StructType) -> ValidationResult:
    """Split rows into accepted and rejected, listing all ``violations`` of each rejected row."""
    prepared_df, _, violations = _build_casts_and_violations(df, schema)
    rejected_df = prepared_df.where(coalesce(*violations).isNotNull())
    return ValidationResult(
        cast_rows(df, schema).where(col("violation").isNull()).drop("violation"),
        rejected_df.withColumn("violations", array_compact(array(*violations))).drop(
            "_typed"
        ),
    )


def require_unique_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the same rows, failing the job if ``key`` is null or duplicated.

    The result is partitioned by the key, so a subsequent join on it avoids another shuffle.
    """
    row = struct(*map(named, df.columns))
    grouped_df = df.groupBy(*key).agg(
        count("*").alias("_copies"), first(row).alias("_row")
    )
    is_valid = reduce(
        and_, (named(name).isNotNull() for name in key), col("_copies") == 1
    )
    error = raise_error(
        concat(lit("key is null or not unique: "), to_json_object(*key))
    )
    # Spark tracks partitioning only for the grouping columns, not for their copies in the struct.
    columns = [named(n) if n in key else col("_row")[n].alias(n) for n in df.columns]
    return grouped_df.where(when(is_valid, True).otherwise(error)).select(*columns)


def _build_casts_and_violations(
    df: DataFrame, schema: StructType
) -> tuple[DataFrame, dict[str, Column], list[Column]]:
    """Return ``df`` with casts computed, the cast columns by name, and a violation per field."""
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: _try_cast_field(field, source_types[field.name])
        for field in schema
        if source_types[field.name] != _storage_type(field)
    }
    if casts:
        df = with_columns_no_pushdown(
            df, {"_typed": struct(*(c.alias(n) for n, c in casts.items()))}
        )
    cast_cols = {name: col("_typed")[name] for name in casts}
    return (
        df,
        cast_cols,
        [_field_violation(field, cast_cols.get(field.name)) for field in schema],
    )


def _storage_type(field: StructField) -> DataType:
    return StringType() if isinstance(field.dataType, VarcharType) else field.dataType


def _try_cast_field(field: StructField, source_type: DataType) -> Column:
    """Cast the field to its declared type, returning null if the cast fails."""
    value = named(field.name)
    target_type = _storage_type(field)
    pattern = field.metadata.get(_PATTERN_METADATA_KEY)
    match source_type, target_type:
        case StringType(), IntegralType():
            return parsing.parse_integer(
                value, target_type, pattern or parsing.INTEGER_PATTERN
            )
        case StringType(), DecimalType():
            return parsing.parse_decimal(
                value, target_type, pattern or parsing.DECIMAL_PATTERN
            )
        case StringType(), DateType():
            return parsing.parse_date(value)
        case StringType(), TimestampNTZType():
            return parsing.parse_timestamp(value)
        case FractionalType(), IntegralType():
            return F.round(value).try_cast(target_type)
        case _:
            return value.try_cast(target_type)


def _field_violation(field: StructField, cast_value: Column | None) -> Column:
    """Return the field's violation, or null if valid. Pass ``cast_value`` if its type changes."""
    raw_value = named(field.name)
    length = F.length(raw_value if cast_value is None else cast_value)
    problems = {}
    if not field.nullable:
        problems["missing"] = raw_value.isNull()
    if cast_value is not None:
        problems["bad"] = raw_value.isNotNull() & cast_value.isNull()
    if isinstance(field.dataType, VarcharType):
        problems["too_long"] = length > field.dataType.length

    violation = lit(None)
    for problem, condition in problems.items():
        found_length = length if problem == "too_long" else lit(None)
        details = struct(lit(field.name), lit(problem), found_length).cast(
            _VIOLATION_TYPE
        )
        violation = when(condition, details).otherwise(violation)
    return violation.cast(_VIOLATION_TYPE)
