"""Deduplicate runs of lines across the corpus, keeping the first occurrence.

Lines are identified by a 128-bit hash, since 64 bits would collide across billions of lines. A
unique line cannot be part of a duplicate run, so only repeated lines get an ID and enter the suffix
array. There, all occurrences of a run are adjacent, forming an interval whose longest common prefix
is at least the run's length. Duplicate runs of any length are removed by default; set ``min_words``
to keep short ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loadloom.llm.arrays import let
from loadloom.llm.corpus import (
    select_keyed_texts,
    unique_column_name,
    whole_text,
    join_document_results,
)
from loadloom.llm.suffix_array import suffix_array
from loadloom.operators.numbering import running_sums
from loadloom.scratch import materialize, materialized

_WHITE_SPACE = " \t\n\v\f\r"
_DIGEST_COLUMNS = ["high_hash", "low_hash"]
_RANKS_PER_BLOCK = 256


def dedup_lines(docs: DataFrame, min_words: int = 1) -> DataFrame:
    """Remove ``repeated_runs`` from ``text`` and add ``runs_removed`` and ``lines_removed``.

    Other lines are unchanged. A fully duplicated text becomes empty, and a null text stays null.
    Exact duplicate rows count as one document, so they are not deduplicated against each other.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        runs = coalesce(result["runs"], array())
        lines_removed = aggregate(
            runs, lit(0), lambda acc, run: acc + run["end"] - run["start"]
        )
        return {
            "text": _remove_runs(runs),
            "runs_removed": size(runs).cast("long"),
            "lines_removed": lines_removed.cast("long"),
        }

    return join_document_results(docs, repeated_runs(docs, min_words), build_columns)


def drop_repeated_lines(docs: DataFrame, min_words: int = 1) -> DataFrame:
    """Like ``dedup_lines``, but add no columns and drop documents that lose all their words."""
    unchanged_col = unique_column_name(docs, "_untouched")

    def build_columns(result: Column) -> dict[str, Column]:
        return {"text": _remove_runs(result["runs"]), unchanged_col: result.isNull()}

    deduplicated_docs = join_document_results(
        docs, repeated_runs(docs, min_words), build_columns
    )
    return deduplicated_docs.where(col(unchanged_col) | col("text").rlike(r"\S")).drop(
        unchanged_col
    )


@materialized
def repeated_runs(docs: DataFrame, min_words: int = 1) -> DataFrame:
    """Return each affected ``doc`` with its maximal duplicate ``runs`` as ``[start, end)`` ranges.

    A line is a duplicate if it belongs to a run of at least ``min_words`` words that also starts
    earlier (by document ID, then line number) in any document, including its own. Lines are trimmed
    before comparison. Blank lines neither count toward nor break a run, and those between two
    duplicate lines are included in it.
    """
    lines = _find_candidate_sequences(docs, min_words)
    suffixes = suffix_array(lines.select("place", "last", "symbol"))
    duplicate_runs = _find_duplicate_runs(
        _find_minimal_runs(lines, min_words).join(suffixes, "place")
    )

    doc_window = Window.partitionBy("doc").orderBy("place", "length")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    continues_run = col("position") <= F.max(col("position") + col("length")).over(
        preceding_window
    )
    return (
        duplicate_runs.withColumn("opens", ~continues_run.eqNullSafe(True))
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("doc", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "lines"
            )
        )
        .groupBy("doc")
        .agg(sort_array(collect_list("lines")).alias("runs"))
    )


@materialized
def _find_candidate_sequences(docs: DataFrame, min_words: int) -> DataFrame:
    """Find sequences of consecutive repeated lines with at least ``min_words`` words, in corpus order.

    Each line has its ``doc``, its ``line`` number, its ``position`` among the non-blank lines, and
    its ``words`` count capped at ``min_words``. Exact duplicate rows are collapsed by partial
    aggregation, so they are never all shuffled to a single task.
    """
    numbered_lines = transform(
        split("text", "\n"),
        lambda text, line_number: struct(btrim(text, lit(_WHITE_SPACE)), line_number),
    ).cast("array<struct<text: string, line: int>>")
    non_blank_lines = F.filter(numbered_lines, lambda line: line["text"] != "")
    lines = materialize(
        select_keyed_texts(docs)
        .select("doc", posexplode(non_blank_lines).alias("position", "filled"))
        .select(
            "doc",
            "position",
            "filled.line",
            *(
                xxhash64(lit(name), "filled.text").alias(name)
                for name in _DIGEST_COLUMNS
            ),
            size(split("filled.text", r"\s+", min_words)).alias("words"),
        )
    )
    duplicate_digests = lines.groupBy(_DIGEST_COLUMNS).count().where(col("count") > 1)
    symbols = materialize(
        duplicate_digests.select(
            *_DIGEST_COLUMNS, monotonically_increasing_id().alias("symbol")
        )
    )
    sequence_window = Window.partitionBy("doc", col("place") - col("position"))
    return (
        lines.join(symbols, _DIGEST_COLUMNS)
        .drop(*_DIGEST_COLUMNS)
        .distinct()
        .repartitionByRange("doc")
        .sortWithinPartitions("doc", "position")
        .withColumn("place", monotonically_increasing_id())
        .withColumns(
            {
                "last": F.max("place").over(sequence_window),
                "total": F.sum("words").over(sequence_window),
            }
        )
        .where(col("total") >= min_words)
        .drop("total")
    )


def _find_minimal_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Find the shortest runs of at least ``min_words`` words that start or end at each line.

    Every longer duplicate run is covered by such runs, each of which is also a duplicate.
    """
    sequence_window = Window.partitionBy("last")
    line = struct("place", "position", "line", "before", "up_to")
    words = col("words")
    cumulative_words = F.sum(words).over(sequence_window.orderBy("place"))
    end_line = F.last(line).over(
        sequence_window.orderBy("before").rangeBetween(0, min_words - 1)
    )
    start_line = F.first(line).over(
        sequence_window.orderBy("up_to").rangeBetween(1 - min_words, 0)
    )

    def build_run(first: Column, last: Column) -> Column:
        return struct(
            first["place"].alias("place"),
            first["position"].alias("position"),
            (last["place"] - first["place"] + 1).alias("length"),
            first["line"].alias("start"),
            (last["line"] + 1).alias("end"),
            (last["up_to"] - first["before"]).alias("words"),
        )

    return (
        lines.withColumn("up_to", cumulative_words)
        .withColumn("before", col("up_to") - words)
        .select(
            "doc",
            "last",
            array(build_run(line, end_line), build_run(start_line, line)).alias("runs"),
        )
        .select("doc", "last", inline("runs"))
        .where(words >= min_words)
        .distinct()
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Group runs by length and suffix array interval, and return all but the earliest per group."""
    runs = materialize(runs)
    starts_interval = (col("lcp") < col("length")).cast("long")
    max_rank = runs.agg(F.max("rank")).first()[0] or 0
    block = floor(col("rank") / max(_RANKS_PER_BLOCK, max_rank**0.5))
    runs = running_sums(
        runs, {"interval": starts_interval}, ["length"], ["rank"], block
    )
    first_occurrences = runs.groupBy("length", "interval").agg(
        F.min("place").alias("earliest")
    )
    joined_runs = runs.join(materialize(first_occurrences), ["length", "interval"])
    return joined_runs.where(col("place") > col("earliest"))


def _remove_runs(runs: Column) -> Column:
    """Return the row's text without the lines in ``runs``, which must be sorted and disjoint."""

    def get_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(runs["end"], 0)
        ends = array_append(runs["start"], size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    deduplicated_text = array_join(
        let(split(whole_text(), "\n"), get_remaining_lines), "\n"
    )
    return when(size(runs) > 0, deduplicated_text).otherwise(col("text"))
