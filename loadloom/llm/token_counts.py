"""Compute exact corpus token statistics from a histogram of per-document token counts.

Texts are tokenized once and never shuffled. A corpus of T tokens has at most sqrt(2 T) + 1
distinct lengths, so the histogram is small enough to store and query for any context limit.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import cycle
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    floor,
    inline,
    lit,
    struct,
    when,
)

from loadloom.llm.corpus import limit_arrow_batch_size, whole_text
from loadloom.operators.numbering import running_sums
from loadloom.scratch import materialize, materialized

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern applied before byte-level BPE merges for tiktoken vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Its lookahead overflows the stack on very long whitespace runs, so those are split out first.
_LONG_GAP_LENGTH = 100_000
_SPACE = r"[^\S\x1C-\x1F]"
_LONG_WHITESPACE_RUN = re.compile(
    rf"(?<!{_SPACE})({_SPACE}{{{_LONG_GAP_LENGTH},}})(?={_SPACE}|\Z)"
)
_LENGTHS_PER_BLOCK = 64


def with_token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, or 0 for null or empty text.

    ``vocabulary`` is the path to a ``.tiktoken``, ``.json`` or ``.model`` file on the driver. It
    defaults to ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``. No special tokens are added, and
    special token strings in the input are tokenized as ordinary text.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if path.suffix not in _LOADERS:
        raise ValueError(f"{path.name} is none of {', '.join(_LOADERS)}")
    loader = _LOADERS[path.suffix]
    content = path.read_bytes()

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = loader(content)
        for texts in batches:
            yield pa.array([count(text.as_py()) for text in texts], pa.int64())

    return limit_arrow_batch_size(docs).withColumn(
        "n_tokens", count_tokens(whole_text())
    )


@materialized
def length_histogram(counted: DataFrame) -> DataFrame:
    """Return one row per ``n_tokens`` value, treating null as 0 and counting duplicate rows.

    ``n_docs`` is the number of documents of exactly this length. ``docs_at_least`` and
    ``tokens_at_least`` are cumulative sums over this and all greater lengths. ``truncated_tokens``
    is the number of tokens kept if every document is truncated to this length, and ``quantile`` is
    the fraction of documents of at most this length.
    """
    length = col("n_tokens")
    doc_count = col("n_docs")
    histogram = counted.groupBy(coalesce(length, lit(0)).cast("long").alias("n_tokens"))
    histogram = materialize(histogram.agg(F.count("*").alias("n_docs")))
    totals = histogram.agg(F.sum(doc_count), F.sum(doc_count * length)).first()
    total_docs, total_tokens = (lit(total).cast("long") for total in totals)
    sums = {"docs_at_least": doc_count, "tokens_at_least": doc_count * length}
    cumulative_df = running_sums(
        histogram, sums, [], [length.desc()], floor(-length / _LENGTHS_PER_BLOCK)
    )
    tokens_lost = col("tokens_at_least") - length * col("docs_at_least")
    return cumulative_df.withColumns(
        {
            "truncated_tokens": total_tokens - tokens_lost,
            "quantile": (total_docs - col("docs_at_least") + doc_count) / total_docs,
            "total_docs": total_docs,
            "total_tokens": total_tokens,
        }
    )


def context_limit_report(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Report ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``.

    All counts are 0 for an empty corpus.
    """

    def total_above(limit: int, cumulative_col: str) -> Column:
        return coalesce(
            F.max(when(col("n_tokens") > limit, col(cumulative_col))), lit(0)
        )

    def build_row(limit: int) -> Column:
        docs_truncated = total_above(limit, "docs_at_least")
        tokens_lost = total_above(limit, "tokens_at_least") - docs_truncated * limit
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            docs_truncated.alias("docs_cut"),
            (total_above(0, "tokens_at_least") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )

    return histogram.agg(array(*map(build_row, limits)).alias("lines")).select(
        inline("lines")
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers each fraction (``share``) of the documents.

    ``n_tokens`` is null for an empty corpus.
    """

    def build_row(probability: float) -> Column:
        min_length = F.min(when(col("quantile") >= probability, col("n_tokens")))
        return struct(
            lit(float(probability)).alias("share"), min_length.alias("n_tokens")
        )

    return histogram.agg(array(*map(build_row, probabilities)).alias("lines")).select(
        inline("lines")
    )


def _load_tiktoken(content: bytes) -> Callable[[str], int]:
    import tiktoken

    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    @cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def count_tokens(text: str) -> int:
        parts = (
            _LONG_WHITESPACE_RUN.split(text) if len(text) > _LONG_GAP_LENGTH else [text]
        )
        encodings = map(get_encoding, cycle([SPLIT_PATTERN, r"\s+"]))
        return sum(
            len(encoding.encode_ordinary(part))
            for part, encoding in zip(parts, encodings)
        )

    return count_tokens


def _load_huggingface(content: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(content: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}
