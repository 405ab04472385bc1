"""Jobs that flag important dump files by keyword and report on keyword usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from loadloom.operators.keywords import KeywordMatcher
from loadloom.plans import dumps
from loadloom.sources.csv import (
    LINEAGE_COLUMNS,
    CsvFormat,
    skip_header_lines,
    count_data_lines,
)
from loadloom.sources.datasets import read_captured_folder, read_dataset
from loadloom.sources.multiline import scan_records
from loadloom.sources.stage import LineTable, Stage
from loadloom.tables.warehouse import Warehouse

KEYWORD_FIELDS = ("keyword", "added_by", "nonsense")
KEYWORD_FORMAT = CsvFormat(skip_lines=1, quote='"')


def read_keyword_file(stage: Stage) -> DataFrame:
    """Read the keyword list from a staged CSV file."""
    return scan_records(stage, KEYWORD_FORMAT, KEYWORD_FIELDS).select(*KEYWORD_FIELDS)


def audit_files(
    stage: Stage, keywords_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Record the row count of each file whose name matches a keyword pattern.

    Writes the ``keywords`` table, creates the ``keyword_files`` view over it, and overwrites
    ``keyword_audit`` from the view. Rows are counted first, so each file name is matched once
    rather than once per line.
    """

    def build_view(current_keywords_df: DataFrame) -> DataFrame:
        return _find_matching_files(stage, current_keywords_df).select(
            col("file_name").alias("filename"),
            col("row_count").cast("decimal(38,0)").alias("number_of_rows"),
        )

    warehouse.table("keywords").replace(keywords_df)
    warehouse.create_view("keyword_files", ["keywords"], build_view)
    audit_table = warehouse.table("keyword_audit")
    audit_table.replace(warehouse.spark.table("keyword_files"))
    return audit_table.read()


def create_important_dumps_view(warehouse: Warehouse) -> None:
    """Create the ``important_dumps`` view over the current ``dump_history`` and ``keywords``."""

    def build_view(history_df: DataFrame, keywords_df: DataFrame) -> DataFrame:
        row_counts_df = history_df.groupBy("file_name").agg(
            count("*").alias("number_of_rows")
        )
        return (
            KeywordMatcher(keywords_df)
            .matching(row_counts_df, "file_name")
            .drop("is_literal")
        )

    warehouse.create_view("important_dumps", ["dump_history", "keywords"], build_view)


def _find_matching_files(stage: Stage, keywords_df: DataFrame) -> DataFrame:
    row_counts_df = count_data_lines(stage.lines(), dumps.FORMAT)
    return KeywordMatcher(keywords_df).matching(row_counts_df, "file_name")


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[LineTable, DataFrame]:
    stage = read_captured_folder(spark, data_dir, dumps.FOLDER)
    return stage, read_dataset(spark, data_dir, "file_keywords")


def keyword_file_audit_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each dump file whose name contains a keyword as a literal substring."""
    literal_matches_df = _find_matching_files(*_read_inputs(spark, data_dir)).where(
        "is_literal"
    )
    return literal_matches_df.select(
        "file_name", col("row_count").alias("number_of_rows")
    )


def keyword_line_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump lines that match a keyword pattern, flagging literal matches."""
    stage, keywords_df = _read_inputs(spark, data_dir)
    matches_df = stage.number_among_all(
        KeywordMatcher(keywords_df).matching(stage.lines(), "line")
    )
    return skip_header_lines(matches_df, dumps.FORMAT).select(
        *LINEAGE_COLUMNS, "line", "is_literal"
    )


def keyword_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching files and their rows per keyword to find unused or overly broad keywords."""
    stage, keywords_df = _read_inputs(spark, data_dir)
    row_counts_df = count_data_lines(stage.lines(), dumps.FORMAT)
    usage_df = (
        KeywordMatcher(keywords_df)
        .hits(row_counts_df, "file_name")
        .groupBy("keyword")
        .agg(
            count("*").alias("pattern_files"),
            F.sum("row_count").alias("pattern_rows"),
            count_if("is_literal").alias("literal_files"),
            F.sum(when(col("is_literal"), col("row_count"))).alias("literal_rows"),
        )
    )
    return (
        keywords_df.select("keyword")
        .dropna()
        .distinct()
        .join(usage_df, "keyword", "left")
        .fillna(0)
    )
