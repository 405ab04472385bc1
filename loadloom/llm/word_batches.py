"""Tokenize texts into arrays of word IDs for operators that process every word in the corpus."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20
_SPACE = ord(" ")


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    separators = set(separators)
    return bytes(_SPACE if code in separators else code for code in range(256)).lower()


WHITESPACE_SPLIT_TABLE = build_translation_table(b"\t\n\v\f\r ")
PUNCTUATION_SPLIT_TABLE = build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


@dataclass(frozen=True)
class TokenizedBatch:
    """Dictionary-encoded words for a batch of texts.

    ``terms[starts[i] : starts[i + 1]]`` holds the ``vocabulary`` indices of the words in text i.
    """

    vocabulary: pa.Array
    terms: np.ndarray
    starts: np.ndarray


def split_words(texts: pa.Array, table: bytes) -> TokenizedBatch:
    """Split non-null texts into words using a table from ``build_translation_table``."""
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in raw_texts)])
    normalized = b" ".join([b"", *raw_texts, b""]).translate(table)
    in_word = np.frombuffer(normalized, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    word_offsets = np.concatenate([[0], np.cumsum(boundaries[1::2] - boundaries[::2])])
    buffers = [
        None,
        pa.py_buffer(word_offsets),
        pa.py_buffer(normalized.translate(None, b" ")),
    ]
    words = pc.dictionary_encode(
        pa.Array.from_buffers(pa.large_string(), len(boundaries) // 2, buffers)
    )
    return TokenizedBatch(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(boundaries[::2], text_offsets),
    )


def rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``BATCH_BYTES`` of ``text`` each.

    Rows are never split, so a slice can exceed the target by up to the size of its last text.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // BATCH_BYTES, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def build_list_array(
    lengths: Iterable[int] | np.ndarray, values: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
