"""A positional inverted index of the corpus, with exact phrase and proximity search.

The index is sharded by document: each row is a segment covering a few megabytes of text, with the
sorted positions of each term. A frequent term's posting list is therefore split across segments,
and neither indexing nor searching shuffles postings. Query phrases are broadcast in blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from loadloom.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    limit_arrow_batch_size,
    select_keyed_texts,
    whole_text,
)
from loadloom.llm.word_batches import (
    PUNCTUATION_SPLIT_TABLE,
    rebatch_by_size,
    build_list_array,
    concat_ranges,
    split_words,
)
from loadloom.scratch import materialize

QUERY_BLOCK_BYTES = 4 << 20
_CANDIDATES_AT_ONCE = 1 << 20
_SEGMENT_SCHEMA = (
    f"docs array<{DOCUMENT_KEY_TYPE}>, lengths array<bigint>, "
    "terms string, frequencies binary, positions binary"
)
_MATCH_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, item_id string, start bigint, end bigint"


def build_index(docs: DataFrame) -> DataFrame:
    """Build index segments covering every word of every row, ready to be persisted.

    Text is tokenized on ASCII punctuation, control characters and spaces, with A-Z lowercased. Each
    segment holds its ``docs``, their ``lengths`` in words, and its space-separated ``terms``.
    ``positions`` holds 32-bit positions grouped by term, with the group sizes in ``frequencies``.
    """
    return limit_arrow_batch_size(select_keyed_texts(docs)).mapInArrow(
        _build_segments, _SEGMENT_SCHEMA
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc`` and ``n_words`` for each indexed row."""
    return index.select(inline(arrays_zip("docs", "lengths")).alias("doc", "n_words"))


def find_phrases(
    index: DataFrame, items: DataFrame, window: int, slop: int = 0
) -> DataFrame:
    """Find occurrences of any ``window`` consecutive words of an item (``item_id``, ``text``).

    Shorter items are searched as a single phrase, and items without words never match. Each word
    may be up to ``slop`` positions from its expected position relative to the phrase's first word.
    Overlapping or adjacent matches are merged into one row: ``doc``, ``item_id`` as a string, and
    0-based word offsets ``start`` and ``end`` (exclusive). Duplicate documents or items may produce
    duplicate rows.
    """
    items = items.select(col("item_id").cast("string"), whole_text().alias("text"))
    total_bytes = items.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 1
    num_blocks = math.ceil(total_bytes / QUERY_BLOCK_BYTES)

    def search_block(block: int) -> DataFrame:
        queries = items.where(
            pmod(xxhash64("item_id", "text"), num_blocks) == block
        ).distinct()
        broadcast_queries = index.sparkSession.sparkContext.broadcast(queries.toArrow())
        search_fn = partial(_search_segments, broadcast_queries, window, slop)
        matches = materialize(
            limit_arrow_batch_size(index).mapInArrow(search_fn, _MATCH_SCHEMA)
        )
        broadcast_queries.unpersist()
        return matches

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        words = split_words(batch["text"], PUNCTUATION_SPLIT_TABLE)
        postings = np.sort(_encode_postings(words.terms, np.arange(len(words.terms))))
        vocabulary = build_list_array(
            [len(words.vocabulary)], words.vocabulary.cast(pa.string())
        )
        yield pa.record_batch(
            {
                "docs": build_list_array([len(batch)], batch["doc"]),
                "lengths": build_list_array([len(batch)], np.diff(words.starts)),
                "terms": pc.binary_join(vocabulary, " "),
                "frequencies": [np.bincount(words.terms).astype("<u4").tobytes()],
                "positions": [postings.astype("<u4").tobytes()],
            }
        )


def _encode_postings(terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack term id and position into an int64 so a segment's postings form one sorted array."""
    return (terms.astype(np.int64) << 33) + positions


@dataclass(frozen=True)
class _Segment:
    docs: pa.Array
    doc_starts: np.ndarray
    terms: pa.Array
    frequencies: np.ndarray
    positions: np.ndarray
    postings: np.ndarray

    @classmethod
    def read(cls, row: pa.RecordBatch) -> "_Segment":
        frequencies = np.frombuffer(row["frequencies"][0].as_py(), "<u4").astype(
            np.int64
        )
        positions = np.frombuffer(row["positions"][0].as_py(), "<u4").astype(np.int64)
        return cls(
            row["docs"].flatten(),
            np.concatenate([[0], np.cumsum(row["lengths"].flatten())]),
            pc.split_pattern(row["terms"], " ").flatten(),
            frequencies,
            positions,
            _encode_postings(
                np.repeat(np.arange(len(frequencies)), frequencies), positions
            ),
        )

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (phrase, document, start, end) match arrays for rows of segment-local term ids."""
        rarest_first = np.argsort(self.frequencies[phrases], axis=1)
        rarest_terms = np.take_along_axis(phrases, rarest_first[:, :1], 1)[:, 0]
        counts = self.frequencies[rarest_terms]
        posting_starts = (np.cumsum(self.frequencies) - self.frequencies)[rarest_terms]
        _, chunk_starts = np.unique(
            np.cumsum(counts) // _CANDIDATES_AT_ONCE, return_index=True
        )
        for chunk in np.split(np.arange(len(phrases)), chunk_starts[1:]):
            phrase_idx = np.repeat(chunk, counts[chunk])
            anchors = self.positions[
                concat_ranges(posting_starts[chunk], counts[chunk])
            ]
            anchors -= rarest_first[phrase_idx, 0]
            for shift in range(-slop, slop + 1):
                yield self._intersect(
                    phrases, rarest_first, phrase_idx, anchors + shift, slop
                )

    def _intersect(
        self,
        phrases: np.ndarray,
        order: np.ndarray,
        phrase_idx: np.ndarray,
        at: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Intersect candidate start positions ``at`` with each term's offset-adjusted postings."""
        doc_idx = (
            np.searchsorted(self.doc_starts, at, "right").clip(1, len(self.docs)) - 1
        )
        start, last = at, at
        for offsets in order.T:
            offset = offsets[phrase_idx]
            base = _encode_postings(phrases[phrase_idx, offset], 0)
            tolerance = slop * (offset > 0)
            low = np.maximum(at + offset - tolerance, self.doc_starts[doc_idx])
            high = np.minimum(at + offset + tolerance, self.doc_starts[doc_idx + 1] - 1)
            left = np.searchsorted(self.postings, base + low)
            right = np.searchsorted(self.postings, base + high, "right")
            is_match = left < right
            phrase_idx = phrase_idx[is_match]
            doc_idx = doc_idx[is_match]
            at = at[is_match]
            start = np.minimum(start[is_match], self.positions[left[is_match]])
            last = np.maximum(last[is_match], self.positions[right[is_match] - 1])
        return (
            phrase_idx,
            doc_idx,
            start - self.doc_starts[doc_idx],
            last + 1 - self.doc_starts[doc_idx],
        )


def _search_segments(
    shared: Broadcast, window: int, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, texts = (column.combine_chunks() for column in shared.value.columns)
    words = split_words(texts, PUNCTUATION_SPLIT_TABLE)
    lengths = np.diff(words.starts)
    counts = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
    item_idx = np.repeat(np.arange(len(lengths)), counts)
    starts = concat_ranges(words.starts[:-1], counts)
    widths = np.minimum(lengths, window)[item_idx]

    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        segment = _Segment.read(row)
        terms = (
            pc.index_in(words.vocabulary, segment.terms)
            .fill_null(-1)
            .to_numpy()[words.terms]
        )
        missing_cumsum = np.concatenate([[0], np.cumsum(terms < 0)])
        has_all_terms = missing_cumsum[starts + widths] == missing_cumsum[starts]
        intervals = np.empty((4, 0), np.int64)
        for width in np.unique(widths[has_all_terms]):
            candidates = np.flatnonzero(has_all_terms & (widths == width))
            phrases = terms[starts[candidates, None] + np.arange(width)]
            for phrase_idx, *locations in segment.occurrences(phrases, slop):
                intervals = _merge_intervals(
                    np.hstack(
                        [intervals, [item_idx[candidates[phrase_idx]], *locations]]
                    )
                )
        matched_item_idx, doc_idx, start, end = intervals
        columns = [
            segment.docs.take(doc_idx),
            item_ids.take(matched_item_idx),
            start,
            end,
        ]
        yield pa.record_batch(columns, ["doc", "item_id", "start", "end"])


def _merge_intervals(intervals: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (item, document, start, end) columns per item and document."""
    if not intervals.size:
        return intervals
    item, doc, start, end = intervals[:, np.lexsort(intervals[::-1])]
    group = np.cumsum(
        (np.diff(item, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0)
    )
    max_end = np.maximum.accumulate(_encode_postings(group, end))
    first_idx = np.flatnonzero(
        _encode_postings(group, start) > np.concatenate([[-1], max_end[:-1]])
    )
    return np.array(
        [
            item[first_idx],
            doc[first_idx],
            start[first_idx],
            np.maximum.reduceat(end, first_idx),
        ]
    )
