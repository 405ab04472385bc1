"""Compute word n-gram (shingle) sets and count the shingles unique to each document.

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width yields
one shingle, and a text with no words yields none. Shingles are 56-bit hashes, so comparing two
20,000-word texts produces a hash collision about once in a hundred million comparisons.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

from loadloom.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    limit_arrow_batch_size,
    select_keyed_texts,
    get_shuffle_partitions,
)
from loadloom.llm.word_batches import (
    WHITESPACE_SPLIT_TABLE,
    rebatch_by_size,
    build_list_array,
    concat_ranges,
    split_words,
)

SHINGLE_BITS = 56
_SHINGLES_PER_BUCKET = 2_000_000
# Cap the number of buckets each task writes to so that packed rows stay large.
_MAX_FAN_OUT = 4_096
_PACKED_SCHEMA = "bucket bigint, owners binary, counts binary"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def summarize_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc`` key with the ``size`` and 128-bit ``digest`` of its shingle set."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            shingle_sets = _shingle_texts(batch["text"], width)
            sizes = list(map(len, shingle_sets))
            digests = list(map(xxhash.xxh3_128_digest, shingle_sets))
            yield pa.record_batch(
                {"doc": batch["doc"], "size": sizes, "digest": digests}
            )

    schema = f"doc {DOCUMENT_KEY_TYPE}, size bigint, digest binary"
    return limit_arrow_batch_size(select_keyed_texts(docs)).mapInArrow(
        summarize_batches, schema
    )


def build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc`` key and its distinct ``shingles``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            shingle_sets = _shingle_texts(batch["text"], width)
            shingles = build_list_array(
                list(map(len, shingle_sets)), np.concatenate(shingle_sets)
            )
            yield pa.record_batch({"doc": batch["doc"], "shingles": shingles})

    schema = f"doc {DOCUMENT_KEY_TYPE}, shingles array<bigint>"
    return limit_arrow_batch_size(select_keyed_texts(docs)).mapInArrow(
        shingle_batches, schema
    )


def count_unshared_shingles(
    docs: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return partial counts of the shingles that occur in only one row.

    Summing ``private`` by ``doc_id`` gives a lower bound per document. Null IDs are mapped to 0.

    This is the only step that shuffles every shingle in the corpus, so shingles are packed into
    four bytes each, in buckets of bounded size. A collision within a bucket only causes shingles
    to be treated as shared. Each shingle is sent at most twice per batch, so frequent shingles do
    not skew the buckets. Above a few thousand buckets, partitioning takes two passes, as in a
    radix sort.
    """
    num_buckets = max(
        get_shuffle_partitions(docs), math.ceil(total_shingles / _SHINGLES_PER_BUCKET)
    )
    buckets_per_group = math.ceil(num_buckets / _MAX_FAN_OUT)
    shuffle_schema = f"{_PACKED_SCHEMA}, shingles binary"

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            shingle_sets = _shingle_texts(batch["text"], width)
            ids = batch["doc"].field("doc_id").fill_null(0)
            owners = np.repeat(ids.to_numpy(), list(map(len, shingle_sets)))
            if len(owners):
                yield from _partition_shingles(
                    np.concatenate(shingle_sets), owners, num_buckets, buckets_per_group
                ).to_batches()

    def repartition_group(group: pa.Table) -> pa.Table:
        owners = np.repeat(*_decode_doc_counts(group))
        return _partition_shingles(
            _decode_binary_column(group["shingles"], "<i8"),
            owners,
            num_buckets,
            together=1,
        )

    def group_by_salted_bucket(df: DataFrame) -> GroupedData:
        salted_df = df.withColumn("share", spark_partition_id() % buckets_per_group)
        return salted_df.groupBy("bucket", "share")

    packed_df = limit_arrow_batch_size(select_keyed_texts(docs)).mapInArrow(
        partition_batches, shuffle_schema
    )
    if buckets_per_group > 1:
        packed_df = group_by_salted_bucket(packed_df).applyInArrow(
            repartition_group, shuffle_schema
        )
    partial_counts_df = packed_df.groupBy("bucket").applyInArrow(
        lambda bucket: _count_unshared_in_bucket(
            bucket, num_buckets // buckets_per_group
        ),
        _PACKED_SCHEMA,
    )
    return group_by_salted_bucket(partial_counts_df).applyInArrow(
        _sum_bucket_counts, "doc_id bigint, private bigint"
    )


def _shingle_texts(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    lengths = np.diff(words.starts)
    # Zero-pad each text so that short texts still fill one shingle and no shingle spans two texts.
    starts = words.starts + width * np.arange(len(words.starts))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[words.terms]
    ngram_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
        ngram_hashes += padded[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
    shingles = (ngram_hashes >> np.uint64(64 - SHINGLE_BITS)).view(np.int64)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count]) for start, count in zip(starts, counts)
    )
    return [
        doc_shingles[_is_run_start(doc_shingles)] for doc_shingles in sorted_shingles
    ]


def _partition_shingles(
    shingles: np.ndarray, owners: np.ndarray, num_buckets: int, together: int
) -> pa.Table:
    """Hash-partition shingles into one packed row per group of ``together`` buckets.

    When each group is a single bucket, only the low 32 bits of each shingle are needed.
    """
    order = np.argsort(shingles)
    keep_mask = np.ones(len(order), bool)
    keep_mask[order[2:]] = shingles[order[2:]] != shingles[order[:-2]]
    shingles, owners = shingles[keep_mask], owners[keep_mask]
    payload = shingles.astype("<u4" if together == 1 else "<i8")
    return pa.Table.from_pylist(
        [
            _encode_doc_counts(bucket, owners[indices])
            | {"shingles": payload[indices].tobytes()}
            for bucket, indices in _group_indices_by_key(
                (shingles >> 32) % num_buckets // together
            )
        ]
    )


def _count_unshared_in_bucket(bucket: pa.Table, num_buckets: int) -> pa.Table:
    """Count each document's unshared shingles in a bucket and partition the counts by document."""
    shingles = _decode_binary_column(bucket["shingles"], "<u4")
    order = np.argsort(shingles)
    is_start = _is_run_start(shingles[order])
    unshared_indices = order[is_start & np.append(is_start[1:], True)]
    owners = np.sort(np.repeat(*_decode_doc_counts(bucket))[unshared_indices])
    rows = [
        _encode_doc_counts(bucket_id, owners[indices])
        for bucket_id, indices in _group_indices_by_key(
            _partition_hash(owners) % num_buckets
        )
    ]
    return pa.Table.from_pylist(rows, bucket.drop_columns("shingles").schema)


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    owners, counts = _decode_doc_counts(bucket)
    ids, inverse_indices = np.unique(owners, return_inverse=True)
    return pa.table(
        {
            "doc_id": ids,
            "private": np.bincount(inverse_indices, counts).astype(np.int64),
        }
    )


def _encode_doc_counts(bucket: int, owners: np.ndarray) -> dict[str, int | bytes]:
    """Run-length encode document IDs as ID deltas and run lengths, which both compress well."""
    run_starts = np.flatnonzero(_is_run_start(owners))
    deltas = np.diff(owners[run_starts], prepend=0)
    counts = np.diff(run_starts, append=len(owners))
    return {
        "bucket": bucket,
        "owners": _to_byte_planes(deltas),
        "counts": _to_byte_planes(counts),
    }


def _decode_doc_counts(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    owners = [
        np.cumsum(_from_byte_planes(deltas)) for deltas in bucket["owners"].to_pylist()
    ]
    counts = map(_from_byte_planes, bucket["counts"].to_pylist())
    return np.concatenate(owners), np.concatenate(list(counts))


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Split integers into byte planes, least significant first, to produce long runs of zeros."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _decode_binary_column(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _partition_hash(ids: np.ndarray) -> np.ndarray:
    """Hash IDs in blocks of 64 to spread any ID pattern while keeping nearby IDs together."""
    return ((ids >> 6).view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)).view(
        np.int64
    )


def _is_run_start(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with its indices in ascending order."""
    sorted_pairs = np.sort(keys << 32 | np.arange(len(keys)))
    group_starts = np.flatnonzero(_is_run_start(sorted_pairs >> 32))
    return zip(
        (sorted_pairs[group_starts] >> 32).tolist(),
        np.split(sorted_pairs & 0xFFFFFFFF, group_starts[1:]),
    )
