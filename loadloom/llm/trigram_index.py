"""An inverted trigram index for finding candidate documents for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three bytes of
the lowercased text. Posting lists are stored as one 64-bit bitmap per block of 64 IDs, so they are
never collected in full and can be intersected with bitwise operations.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    length,
    lit,
    lower,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from loadloom.llm.corpus import whole_text

_BLOCK_BITS = 6
# A subpattern that expands to more literals than this is treated as matching anything.
_MAX_LITERALS = 12
# Java differs from Python on nested and intersected classes, the u and x flags, and octal escapes.
_INCOMPATIBLE_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\(\?[a-z]*[ux]|\\0")


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean query over trigrams and subqueries: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    parts: tuple["str | TrigramQuery", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by this query and its subqueries."""
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*trigram_sets)

    def documents(self, postings: Column) -> Column:
        """Return the bitmap of matching documents, given a block's trigram-to-bitmap map."""
        bitmaps = [
            (
                coalesce(postings[_trigram_key(part)], lit(0))
                if isinstance(part, str)
                else part.documents(postings)
            )
            for part in self.parts
        ]
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Build a query that every matching text satisfies, or return None if no trigram is required.

    Patterns that use Java-specific syntax also return None, which avoids false negatives.
    """
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return None
    try:
        return _sequence_query(parser.parse(pattern))
    except re.error:
        return None


def build_index(docs: DataFrame) -> DataFrame:
    """Build an index with one ``documents`` bitmap per hex-encoded ``trigram`` and ``block``.

    Persist the index to search the same corpus repeatedly. If it is not persisted, Spark computes
    only the posting lists that a search reads. Rows with the same ID share a bit, which can only
    add false positives.
    """
    texts_df = docs.select(
        document_block().alias("block"),
        document_bit().alias("bit"),
        lower(whole_text()).cast("binary").alias("bytes"),
    )
    starts = when(length("bytes") >= 3, sequence(lit(1), length("bytes") - 2))
    return (
        texts_df.select("*", explode(starts).alias("start"))
        .select(
            "block", "bit", F.hex(substring("bytes", col("start"), 3)).alias("trigram")
        )
        .groupBy("trigram", "block")
        .agg(bit_or("bit").alias("documents"))
    )


def search_index(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return ``candidates``, one bitmap per query, for each ``block`` that has any candidate."""
    trigram_keys = sorted(
        {_trigram_key(trigram) for query in queries for trigram in query.trigrams()}
    )
    postings = map_from_entries(collect_list(struct("trigram", "documents")))
    bitmaps = array(*(query.documents(col("postings")) for query in queries))
    return (
        index.where(col("trigram").isin(trigram_keys))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", bitmaps.cast("array<bigint>").alias("candidates"))
        .where(exists("candidates", lambda bitmap: bitmap != 0))
    )


def document_block() -> Column:
    """Return the index block that contains the row's document."""
    return shiftright(_document_slot(), _BLOCK_BITS)


def document_bit() -> Column:
    """Return the bitmask for the row's document within its block."""
    bit_index = _document_slot().bitwiseAND((1 << _BLOCK_BITS) - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def _document_slot() -> Column:
    return coalesce(col("doc_id").cast("long"), xxhash64("text"))


def _trigram_key(trigram: str) -> str:
    return trigram.encode().hex().upper()


def _sequence_query(nodes: Iterable[tuple]) -> TrigramQuery | None:
    """Build an AND query over a sequence's literal runs and the non-literal nodes between them."""
    subqueries, run_literals = [], {""}
    for node in nodes:
        literals = _node_literals(node)
        if extended_literals := _concat_literals(run_literals, literals):
            run_literals = extended_literals
            continue
        subqueries += [
            _literals_query(run_literals),
            None if literals else _node_query(node),
        ]
        run_literals = literals or {""}
    return _all_of([*subqueries, _literals_query(run_literals)])


def _node_query(node: tuple) -> TrigramQuery | None:
    match node:
        case (syntax.SUBPATTERN, (*_, inner)) | (syntax.ATOMIC_GROUP, inner):
            return _sequence_query(inner)
        case (syntax.BRANCH, (_, branches)):
            return _any_of([_sequence_query(branch) for branch in branches])
        case (
            syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT,
            (min_repeats, _, inner),
        ):
            return _sequence_query(list(inner) * min(min_repeats, 3))
    return None


def _node_literals(node: tuple) -> set[str] | None:
    """Return the lowercased literals a node can match, if they are few and all printable ASCII."""
    match node:
        case (syntax.LITERAL, code) if 0x20 <= code < 0x7F:
            return {chr(code).lower()}
        case (syntax.RANGE, (low, high)) if high - low < _MAX_LITERALS:
            return _union_literals(
                [
                    _node_literals((syntax.LITERAL, code))
                    for code in range(low, high + 1)
                ]
            )
        case (syntax.IN, members):
            return _union_literals([_node_literals(member) for member in members])
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _):
            return {""}
        case (syntax.SUBPATTERN, (*_, inner)) | (syntax.ATOMIC_GROUP, inner):
            return _sequence_literals(inner)
        case (syntax.BRANCH, (_, branches)):
            return _union_literals([_sequence_literals(branch) for branch in branches])
        case (
            syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT,
            (0, 1, inner),
        ):
            return _union_literals([{""}, _sequence_literals(inner)])
    return None


def _sequence_literals(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_literals, map(_node_literals, nodes), {""})


def _concat_literals(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    return (
        heads
        and tails
        and _union_literals([{head + tail for head in heads for tail in tails}])
    )


def _union_literals(literal_sets: Sequence[set[str] | None]) -> set[str] | None:
    literals = set().union(*literal_sets) if all(literal_sets) else None
    return literals if literals and len(literals) <= _MAX_LITERALS else None


def _literals_query(literals: set[str]) -> TrigramQuery | None:
    return _any_of(
        [
            _all_of([text[i : i + 3] for i in range(len(text) - 2)])
            for text in sorted(literals)
        ]
    )


def _all_of(parts: Sequence[str | TrigramQuery | None]) -> TrigramQuery | None:
    required_parts = tuple(dict.fromkeys(part for part in parts if part))
    return TrigramQuery(True, required_parts) if required_parts else None


def _any_of(parts: Sequence[TrigramQuery | None]) -> TrigramQuery | None:
    return TrigramQuery(False, tuple(dict.fromkeys(parts))) if all(parts) else None
