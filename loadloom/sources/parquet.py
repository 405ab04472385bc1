"""Read Parquet sources whose schemas are not known in advance."""

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType, StringType, StructField, StructType

from loadloom.filesystem import escape_glob
from loadloom.functions.variants import to_json_object
from loadloom.literals import create_literal_df
from loadloom.operators.conform import cast_or_fail, align_to_schema
from loadloom.operators.projection import union_all

# Matches data files. Writers prefix marker files and in-progress output with '_' or '.'.
DATA_FILE_PATTERN = r"(?:[^_./][^/]*/)*[^_./][^/]*"


class DetectedColumn(NamedTuple):
    """A column found in one or more sources."""

    name: str
    data_type: DataType
    source_count: int


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, merging the schemas of all file footers.

    Columns with conflicting types are cast to string.
    """
    try:
        return spark.read.option("mergeSchema", True).parquet(path)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    return union_by_name(read_files_by_schema(spark, path))


def read_files_by_schema(spark: SparkSession, *paths: str) -> list[DataFrame]:
    """Read ``paths`` recursively and return one DataFrame per distinct file schema.

    Executors read the footers with PyArrow, which must support the file system.
    """

    # Nested functions are pickled by value, so workers do not need this package installed.
    @arrow_udf("string")
    def schema_digest(uris: pa.Array) -> pa.Array:
        schemas = (
            pq.read_schema(uri.replace("s3a://", "s3://", 1))
            for uri in uris.to_pylist()
        )
        serialized = (schema.remove_metadata().serialize() for schema in schemas)
        return pa.array(
            [hashlib.sha256(buffer).hexdigest() for buffer in serialized], pa.string()
        )

    uris = spark.read.load(
        list(paths), "binaryFile", recursiveFileLookup=True
    ).inputFiles()
    digests_df = create_literal_df(spark, zip(uris), "uri STRING").select(
        "uri", schema_digest("uri")
    )
    files_by_digest = defaultdict(list)
    for uri, digest in sorted(digests_df.collect()):
        files_by_digest[digest].append(escape_glob(unquote(uri)))
    return [spark.read.parquet(*files) for files in files_by_digest.values()]


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames using the schema from ``detect_schema``, with null for missing columns."""
    schema = detect_schema(dfs)
    return union_all([cast_or_fail(align_to_schema(df, schema), schema) for df in dfs])


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each Parquet row as a JSON string in ``record``, omitting null columns."""
    return read_with_merged_schema(spark, path).select(
        to_json_object("*").alias("record")
    )


def detect_columns(dfs: Sequence[DataFrame]) -> list[DetectedColumn]:
    """Return the columns of all DataFrames in order of first appearance, with lowercase names.

    Columns with conflicting types fall back to string, where Spark's own schema merge would fail.
    """
    types_by_name: dict[str, list[DataType]] = {}
    for df in dfs:
        for field in df.schema:
            types_by_name.setdefault(field.name.lower(), []).append(field.dataType)
    return [
        DetectedColumn(
            name, types[0] if len(set(types)) == 1 else StringType(), len(types)
        )
        for name, types in types_by_name.items()
    ]


def detect_schema(dfs: Sequence[DataFrame]) -> StructType:
    """Return a merged schema that covers all the DataFrames."""
    return StructType([StructField(c.name, c.data_type) for c in detect_columns(dfs)])
