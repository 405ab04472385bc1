"""Read CSV records with line breaks in quoted fields, splitting each file across many tasks.

Spark's ``multiLine`` option reads a whole file in one task. With strict quoting, a line starts
inside a field if and only if an odd number of quotes precedes it, which a running sum can compute.
One pass summarizes each block of lines. A plain block, in which every line is a record, needs no
further work; only the lines of the other blocks are sorted, materialized and reassembled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat_ws,
    count_if,
    floor,
    length,
    lit,
    replace,
    when,
)

from loadloom.operators.joins import find_hot_keys, salted_join
from loadloom.operators.numbering import block_key, running_sums
from loadloom.operators.ordered_lists import collect_sorted
from loadloom.scratch import materialize
from loadloom.sources.csv import LINEAGE_COLUMNS, CsvFormat, split_lines
from loadloom.sources.stage import Stage, is_blank

LINES_PER_BLOCK = 65_536
_BLOCK = "block"


def scan_records(stage: Stage, csv: CsvFormat, fields: Sequence[str]) -> DataFrame:
    """Like ``csv.scan_csv``, but for multiline records. Raise if a file has malformed quoting."""
    return split_lines(read_data_records(stage, csv, strict=True), csv, fields).select(
        *LINEAGE_COLUMNS, *fields
    )


def read_data_records(stage: Stage, csv: CsvFormat, strict: bool = False) -> DataFrame:
    """Like ``csv.read_data_lines``, but ``line`` and ``file_row_number`` refer to whole records.

    Malformed quoting makes record boundaries ambiguous, so such a file yields no rows, or raises an
    error if ``strict`` is set. These files are detected first, so an unclosed quote never pulls the
    rest of a file into one task.
    """
    if csv.quote is None:
        raise ValueError("only a format with a quote can have records of several lines")
    lines_df = _assign_blocks(stage.numbered_lines(keep_blank=True), csv)
    summary_df = materialize(_with_plain_flag(_summarize_blocks(lines_df, csv)))
    start_states_df = summary_df.where("NOT is_plain").select(_BLOCK, "starts_open")
    quote_state_df = materialize(
        _with_quote_state(lines_df.join(start_states_df, _BLOCK))
    )
    corrected_df = _summarize_blocks(quote_state_df, csv).withColumn(
        "is_plain", lit(False)
    )
    blocks_df = materialize(
        summary_df.where("is_plain").drop("starts_open").unionByName(corrected_df)
    )

    files_df = materialize(_validate_file_quoting(blocks_df))
    if strict and (malformed_file := files_df.where("broken").first()):
        raise ValueError(f"the quoting of {malformed_file.file_name} is broken")
    hot_keys = find_hot_keys(files_df, "file_name", weight=col("blocks"))
    valid_df = salted_join(
        blocks_df,
        files_df.where("broken"),
        "file_name",
        [_BLOCK],
        hot_keys,
        "left_anti",
    )

    block_counts_df = materialize(
        _with_running_count(valid_df, "last_record", col("records"))
    )
    records_df = _get_single_line_records(
        lines_df, block_counts_df.where("is_plain")
    ).unionByName(
        _assemble_multiline_records(
            quote_state_df, block_counts_df.where("NOT is_plain")
        )
    )
    numbered_df = records_df.withColumn(
        "file_row_number", col("record_no") - csv.skip_lines
    )
    return numbered_df.where(col("file_row_number") > 0).select(
        *LINEAGE_COLUMNS, "line"
    )


def _assign_blocks(lines_df: DataFrame, csv: CsvFormat) -> DataFrame:
    """Add each line's block key and whether it ``flips`` the quote state.

    Each line is initially assumed to be a complete record.
    """
    unquoted = replace(col("line"), lit(csv.quote))
    return lines_df.withColumns(
        {
            _BLOCK: block_key(["file_name"], floor(col("line_no") / LINES_PER_BLOCK)),
            "flips": (length("line") - length(unquoted)) % 2 == 1,
            "continues": lit(False),
            "leaves_open": lit(False),
        }
    )


def _summarize_blocks(lines_df: DataFrame, csv: CsvFormat) -> DataFrame:
    """Aggregate counts and quoting validity per block.

    Each line is validated independently, after adding the quotes opened or closed on other lines.
    """
    opening_quote = when(col("continues"), csv.quote)
    closing_quote = when(col("leaves_open"), csv.quote)
    is_malformed = ~csv.is_well_quoted(
        concat_ws("", opening_quote, "line", closing_quote)
    )
    return lines_df.groupBy(_BLOCK).agg(
        col(_BLOCK)["file_name"].alias("file_name"),
        F.max("line_no").alias("last_line"),
        F.count("*").alias("lines"),
        count_if("flips").alias("flips"),
        count_if(~col("continues") & ~is_blank(col("line"))).alias("records"),
        bool_or(is_malformed).alias("broken"),
    )


def _with_plain_flag(blocks_df: DataFrame) -> DataFrame:
    """Flag whether each block starts in a quoted field (``starts_open``) or ``is_plain``."""
    prior_flips = _cumulative_sum(col("flips"), "file_name", "last_line") - col("flips")
    is_plain = (
        ~col("starts_open") & (col("flips") == 0) & (col("records") == col("lines"))
    )
    return blocks_df.withColumn("starts_open", prior_flips % 2 == 1).withColumn(
        "is_plain", is_plain
    )


def _with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Flag whether each line ``continues`` a quoted field and whether it ``leaves_open`` one.

    Blank lines outside quoted fields are dropped.
    """
    flip_count = _cumulative_sum(col("flips").cast("int"), _BLOCK, "line_no")
    leaves_open = col("starts_open") != (col("flip_count") % 2 == 1)
    quote_state_df = lines_df.withColumn("flip_count", flip_count).withColumns(
        {"continues": leaves_open != col("flips"), "leaves_open": leaves_open}
    )
    record_lines_df = quote_state_df.where(col("continues") | ~is_blank(col("line")))
    return record_lines_df.drop("starts_open", "flip_count")


def _validate_file_quoting(blocks_df: DataFrame) -> DataFrame:
    """Flag a file as ``broken`` if any block is malformed or it ends inside a quoted field."""
    is_malformed = bool_or("broken") | (F.sum("flips") % 2 == 1)
    return blocks_df.groupBy("file_name").agg(
        is_malformed.alias("broken"), F.count("*").alias("blocks")
    )


def _get_single_line_records(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return the records of plain blocks, numbered by line number minus a per-block offset."""
    offsets_df = blocks_df.select(
        _BLOCK, (col("last_line") - col("last_record")).alias("shift")
    )
    record_no = (col("line_no") - col("shift")).alias("record_no")
    return lines_df.join(offsets_df, _BLOCK).select("file_name", record_no, "line")


def _assemble_multiline_records(
    quote_state_df: DataFrame, blocks_df: DataFrame
) -> DataFrame:
    """Reassemble the records of non-plain blocks by concatenating their lines in order."""
    offsets_df = blocks_df.select(
        _BLOCK, (col("last_record") - col("records")).alias("offset")
    )
    records_started = _cumulative_sum(
        (~col("continues")).cast("int"), _BLOCK, "line_no"
    )
    return (
        quote_state_df.join(offsets_df, _BLOCK)
        .withColumn("record_no", col("offset") + records_started)
        .groupBy("file_name", "record_no")
        .agg(array_join(collect_sorted(col("line"), ["line_no"]), "\n").alias("line"))
    )


def _with_running_count(blocks_df: DataFrame, name: str, count: Column) -> DataFrame:
    return running_sums(
        blocks_df,
        {name: count},
        within=["file_name"],
        order=["last_line"],
        block=floor(col("last_line") / LINES_PER_BLOCK**2),
    )


def _cumulative_sum(values: Column, within: str, order: str) -> Column:
    window = (
        Window.partitionBy(within)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(values).over(window)
