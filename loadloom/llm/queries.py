"""Queries that run each operator with production settings on the full datasets in a directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from loadloom.llm import (
    main_text,
    mixing,
    personal_data,
    secret_scan,
    token_counts,
    toxicity,
)
from loadloom.llm.decontamination import contamination
from loadloom.llm.jaccard_join import near_duplicates
from loadloom.llm.lexicon_learning import learn_lexicon
from loadloom.llm.line_dedup import dedup_lines
from loadloom.llm.spans import SpanRule, sort_spans
from loadloom.scratch import materialize
from loadloom.sources.datasets import read_dataset

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation for a mix 1.5 times the size of the corpus."""
    docs = mixing.with_sizes(read_dataset(spark, data_dir, "documents"))
    allocations = allocate_source_mix(
        materialize(docs.select("doc_id", "source", "size"))
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    components = near_duplicates(
        read_dataset(spark, data_dir, "documents"), width=3, similarity=0.9
    )
    component_id = col("first.doc_id").alias("component_id")
    return components.select("doc.doc_id", "n_shingles", component_id, "n_links")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article text, excluding menus, adverts, comments and markup."""
    pages = read_dataset(spark, data_dir, "pages")
    extracted = main_text.with_main_text(pages, main_text.train(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of personal data and of words that could re-identify it."""
    sanitised = personal_data.sanitise(read_dataset(spark, data_dir, "documents"))
    return _build_span_report(
        sanitised, personal_data.ENTITY_RULES, lambda kind, start: [kind, start]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained without the held-out labels."""
    docs = read_dataset(spark, data_dir, "documents")
    scored = toxicity.with_toxicity(docs, train_toxicity_lexicon(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length and report what truncating at each length would retain."""
    docs = read_dataset(spark, data_dir, "documents")
    return token_counts.length_histogram(token_counts.with_token_counts(docs))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, keys and tokens in each document."""
    scanned = secret_scan.scan_secrets(read_dataset(spark, data_dir, "documents"))
    return _build_span_report(
        scanned, secret_scan.GENERIC_RULES, lambda kind, start: [start, kind]
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matching items."""
    docs, benchmark = (
        read_dataset(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination(docs, benchmark).select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that duplicate an earlier passage from each document."""
    deduplicated = dedup_lines(read_dataset(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "runs_removed", "lines_removed")


def allocate_source_mix(docs: DataFrame) -> DataFrame:
    """Allocate the production mix with round-robin source weights 3, 1, 2 and at most 2 epochs."""
    return mixing.allocate_budget(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Train the lexicon on the 75% of labels that are not held out."""
    labels = read_dataset(spark, data_dir, "labels").where(~_is_held_out())
    return learn_lexicon(read_dataset(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _build_span_report(
    docs: DataFrame,
    base_rules: Sequence[SpanRule],
    sort_key: Callable[[Column, Column], Sequence[Column]],
) -> DataFrame:
    """Report counts and a digest of the ``base_rules`` spans, plus a list of all spans.

    ``sort_key`` receives a span's kind and start offset. Kinds sort in ``base_rules`` order, with
    all other kinds last.
    """
    kinds = [rule.kind for rule in base_rules]

    def span_sort_key(span: Column) -> Sequence[Column]:
        rank = array_position(lit(kinds), span["kind"])
        return sort_key(struct(rank == 0, rank, span["kind"]), span["start"])

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return docs.withColumn("spans", sort_spans(col("spans"), span_sort_key)).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
