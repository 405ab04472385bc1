"""Detect credentials in text, using a trigram index to prefilter documents for each rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, length, regexp_extract, struct, when

from loadloom.llm import spans, trigram_index
from loadloom.llm.corpus import broadcast_if_small, unique_column_name, whole_text
from loadloom.llm.spans import SpanRule
from loadloom.scratch import materialize

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SpanRule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda text: length(regexp_extract(text, _ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    SpanRule("access", r"AKIA[A-Z0-9]{16,}"),
    SpanRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SpanRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
    ),
    SpanRule("repository_token", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    SpanRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SpanRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]+"),
    SpanRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SpanRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SpanRule] = GENERIC_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``spans``, sorted by position, and ``redacted_text`` to every row.

    Each rule runs on the documents that contain its required trigrams, or on all documents if it
    has none. Either way, the results match a full scan. ``index`` may be the persisted output of
    ``trigram_index.build_index`` for these documents. Null text has no spans and stays null.
    """
    queries = {rule: trigram_index.build_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule in queries if queries[rule]]
    index = trigram_index.build_index(docs) if index is None else index
    blocks = materialize(
        trigram_index.search_index(index, [queries[rule] for rule in indexed_rules])
    )
    block_col = unique_column_name(docs, "_block")
    blocks = broadcast_if_small(blocks).select(struct("*").alias(block_col))

    def apply_rule(rule: SpanRule) -> Column:
        matches = rule.spans(whole_text())
        if rule not in indexed_rules:
            return matches
        candidate_mask = col(block_col)["candidates"][indexed_rules.index(rule)]
        is_candidate = candidate_mask.bitwiseAND(trigram_index.document_bit()) != 0
        return when(is_candidate, matches).otherwise(spans.empty_spans())

    return (
        docs.join(
            blocks, trigram_index.document_block() == col(block_col)["block"], "left"
        )
        .withColumn(
            "spans",
            spans.sort_spans_by_position(
                concat(spans.empty_spans(), *map(apply_rule, rules))
            ),
        )
        .withColumn("redacted_text", spans.replace_spans(col("text"), col("spans")))
        .drop(block_col)
    )
