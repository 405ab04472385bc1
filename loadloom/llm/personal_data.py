"""Detect personal data (PII) and words that could re-identify it after masking.

Protected entities are detected with regular expressions. Corpus statistics then measure how much
each word in a document discloses about each entity in it, following Sánchez and Batet,
"C-sanitized" (2016): pointwise mutual information normalised by the entity's information content,

    disclosure = log(P(entity | word) / P(entity)) / -log(P(entity)),

which is 0 for an unrelated word and 1 for a word that never occurs without the entity. A risky word
is generalised to its prefix, or removed if the prefix is also a disclosure risk.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    forall,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from loadloom.llm import spans
from loadloom.llm.arrays import let, running_totals
from loadloom.llm.corpus import select_keyed_texts, whole_text, join_document_results
from loadloom.llm.spans import SpanRule
from loadloom.scratch import materialize, materialized

_LETTER = r"[\p{L}\p{M}\p{N}]"
_TERM = _LETTER + "+"
_GENERAL_LETTERS, _GENERAL_MARK = 3, "*"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    values = transform(split(reverse(_extract_digits(value)), ""), luhn_value)
    checksum = aggregate(values, lit(0), lambda acc, x: acc + x)
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change the matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
ENTITY_RULES = (
    SpanRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanRule(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    SpanRule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    SpanRule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for flagging a word as a disclosure risk for an entity.

    A word and an entity co-occur if they appear anywhere in the same document. The word is risky if
    they co-occur in at least ``min_texts`` distinct texts and its score is at least ``threshold``.
    """

    threshold: float = 0.95
    min_texts: int = 3


def sanitise(
    docs: DataFrame,
    rules: Sequence[SpanRule] = ENTITY_RULES,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Add ``spans``, sorted by position, and ``sanitised_text`` to every row.

    Entity spans have their rule's kind, and word spans are ``generalised`` or ``removed``. A risky
    word is replaced throughout each document that mentions its entity. Documents without entities
    are unchanged, and null text stays null. Probabilities are computed over all rows, including
    duplicates. An entity that appears in every row has no risky words.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        all_spans = coalesce(result["spans"], spans.empty_spans())
        return {
            "spans": all_spans,
            "sanitised_text": spans.replace_spans(col("text"), all_spans),
        }

    return join_document_results(
        docs, _find_sensitive_spans(docs, rules, policy), build_output_columns
    )


@materialized
def _find_sensitive_spans(
    docs: DataFrame, rules: Sequence[SpanRule], policy: DisclosurePolicy
) -> DataFrame:
    mentions = concat(spans.empty_spans(), *(rule.spans(col("text")) for rule in rules))
    pii_docs = (
        select_keyed_texts(docs)
        .withColumn("mentions", mentions)
        .where(size("mentions") > 0)
    )
    pii_docs = materialize(pii_docs)
    row_count = docs.count()
    pairs = _find_candidate_pairs(docs, pii_docs, row_count, policy)
    risky_terms = _find_risky_terms(_score_disclosures(pairs, row_count), policy)
    risky_doc_terms = materialize(
        pairs.join(risky_terms, ["entity", "term"])
        .groupBy("doc", "term")
        .agg(bool_or("remove").alias("remove"))
    )
    words = (
        pii_docs.join(risky_doc_terms, "doc", "left_semi")
        .select("doc", inline(spans.find_matches(col("text"), _TERM)))
        .withColumn("term", lower("value"))
    )
    kind = when(col("remove"), "removed").otherwise("generalised")
    replacement = when(col("remove"), "").otherwise(_generalise_word(col("value")))
    word_spans = words.join(risky_doc_terms, ["doc", "term"]).select(
        "doc", spans.span(kind, col("start"), col("end"), replacement).alias("span")
    )
    return (
        word_spans.union(pii_docs.select("doc", explode("mentions")))
        .groupBy("doc")
        .agg(collect_set("span").alias("spans"))
        .withColumn("spans", _drop_covered_spans(col("spans")))
    )


@materialized
def _find_candidate_pairs(
    docs: DataFrame, holders: DataFrame, rows: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return the potentially risky (``entity``, ``term``) pairs per ``doc``, with its ``copies``.

    A pair's co-occurrence count, in rows or distinct texts, is bounded by the entity's count and by
    the term's co-occurrence count with any entity. Pairs that are safe even at this upper bound are
    pruned without affecting the result. Counts are materialized before joining so that Spark can
    split partitions skewed by a frequent word or entity.
    """

    def count_per_document(texts: DataFrame, values: Column, key_col: str) -> DataFrame:
        exploded = texts.select("doc", explode(values).alias(key_col))
        return materialize(
            exploded.groupBy("doc", key_col).agg(count("*").alias("copies"))
        )

    def count_frequent(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
        counts = df.groupBy(key_col).agg(
            F.sum("copies").alias(count_col), _count_distinct_texts()
        )
        return counts.where(col("texts") >= policy.min_texts).drop("texts")

    entity_keys = let(
        spans.encode_fixed_width(col("text")),
        lambda encoded: transform(
            "mentions", lambda mention: _entity_key(encoded, mention)
        ),
    )
    entities = count_per_document(holders, array_distinct(entity_keys), "entity")
    entity_counts = materialize(count_frequent(entities, "entity", "with_entity"))
    entities = materialize(entities.join(entity_counts, "entity"))

    terms = count_per_document(
        holders.join(entities, "doc", "left_semi"), _extract_terms(col("text")), "term"
    )
    doc_freqs = docs.select(explode(_extract_terms(whole_text())).alias("term"))
    doc_freqs = doc_freqs.groupBy("term").agg(count("*").alias("with_term"))
    term_counts = materialize(
        count_frequent(terms, "term", "with_any").join(doc_freqs, "term")
    )
    terms = terms.drop("copies").join(term_counts, "term")

    upper_bound = _disclosure_score(least("with_entity", "with_any"), rows)
    return (
        terms.join(entities, "doc")
        .where(upper_bound >= policy.threshold)
        .drop("with_any")
    )


def _score_disclosures(pairs: DataFrame, rows: int) -> DataFrame:
    """Compute the ``disclosure`` score and number of distinct ``texts`` per entity and term."""
    pair_counts = pairs.groupBy("entity", "term", "with_entity", "with_term").agg(
        F.sum("copies").alias("with_both"), _count_distinct_texts()
    )
    disclosure = _disclosure_score(col("with_both"), rows)
    return pair_counts.select("entity", "term", "texts", disclosure.alias("disclosure"))


def _disclosure_score(joint_count: Column, rows: int) -> Column:
    info_content = log(rows / col("with_entity"))
    return try_divide(log(joint_count / col("with_term")) + info_content, info_content)


def _count_distinct_texts() -> Column:
    return count_distinct("doc.text_hash").alias("texts")


def _find_risky_terms(disclosures: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return each entity's risky terms, setting ``remove`` if no safe generalisation exists."""
    is_risky = (col("disclosure") >= policy.threshold) & (
        col("texts") >= policy.min_texts
    )
    risks = materialize(disclosures.where(is_risky).select("entity", "term"))
    is_generalised = col("term").endswith(_GENERAL_MARK)
    unsafe = (
        risks.where(is_generalised)
        .toDF("entity", "general")
        .withColumn("unsafe", lit(True))
    )
    should_remove = col("unsafe").isNotNull() | (length("term") <= _GENERAL_LETTERS)
    return (
        risks.where(~is_generalised)
        .withColumn("general", _generalise_word(col("term")))
        .join(unsafe, ["entity", "general"], "left")
        .select("entity", "term", should_remove.alias("remove"))
    )


def _drop_covered_spans(all_spans: Column) -> Column:
    """Sort spans by position and drop word spans fully contained in an entity mention."""

    def is_word(span: Column) -> Column:
        return span["kind"].isin("generalised", "removed")

    def drop_covered(ordered: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            return ~is_word(span) | (
                span["end"] > coalesce(get(max_ends, index - 1), lit(0))
            )

        return F.filter(ordered, should_keep)

    return let(
        spans.sort_spans(
            all_spans, lambda span: [span["start"], -span["end"], is_word(span)]
        ),
        lambda ordered: let(
            running_totals(ordered["end"], greatest),
            lambda max_ends: drop_covered(ordered, max_ends),
        ),
    )


def _entity_key(encoded_text: Column, mention: Column) -> Column:
    value = spans.slice_fixed_width(encoded_text, mention["start"], mention["end"])
    return xxhash64(mention["kind"], regexp_replace(lower(value), r"[\x20()-]", ""))


def _extract_terms(text: Column) -> Column:
    """Return the distinct lowercased words in a text and their generalised forms."""
    words = array_distinct(regexp_extract_all(lower(text), lit(_TERM), 0))
    return let(
        words,
        lambda terms: concat(terms, array_distinct(transform(terms, _generalise_word))),
    )


def _generalise_word(word: Column) -> Column:
    return concat(substring(word, 1, _GENERAL_LETTERS), lit(_GENERAL_MARK))
