"""Input datasets for the reports, each stored as ``<name>.parquet`` in a common directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadloom.sources.stage import LineTable


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet dataset by name."""
    return spark.read.parquet(dataset_path(data_dir, name))


def read_captured_folder(spark: SparkSession, data_dir: str, folder: str) -> LineTable:
    """Read the lines captured for one landing folder from the ``stage_lines`` dataset."""
    return LineTable(
        read_dataset(spark, data_dir, "stage_lines").where(col("folder") == folder)
    )
