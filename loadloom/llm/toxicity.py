"""Score texts for toxicity with a weighted lexicon, matched in one pass by Aho-Corasick."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from loadloom.llm.corpus import limit_arrow_batch_size, whole_text
from loadloom.llm.folding import normalize_words

THRESHOLD = 0.3
STEM_WILDCARD = "*"
# Common English phrases that would otherwise be false positives.
ALLOWLISTED_PHRASES = (
    "class clown",
    "clown fish",
    "dumb luck",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)
# Length normalization applies only to texts with more words than this.
_FULL_WEIGHT_WORDS = 200


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems (``insult*``), with an allowlist to suppress matches."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES
    bias: float = -4.0

    def score(self, text: Column) -> Column:
        """Return the sigmoid of the bias plus the weighted sum of ``hits``."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = self.automaton()
            for texts in batches:
                hit_counts = (
                    hits(automaton, normalize_words(text.as_py())) for text in texts
                )
                weighted_sums = (
                    sum(self.weights[entry] * n for entry, n in counts.items())
                    for counts in hit_counts
                )
                scores = [
                    (1 + math.tanh((self.bias + total) / 2)) / 2
                    for total in weighted_sums
                ]
                yield pa.array(scores, pa.float64())

        return toxicity(text)

    def automaton(self) -> ahocorasick.Automaton:
        """Build an automaton that maps each normalized pattern to its length and lexicon entry.

        The entry is None for allowlisted phrases.
        """
        automaton = ahocorasick.Automaton()
        entries = {entry: entry for entry in self.weights} | dict.fromkeys(
            self.exceptions
        )
        for phrase, entry in entries.items():
            if words := " ".join(normalize_words(phrase)):
                pattern = (
                    f" {words}" if phrase.endswith(STEM_WILDCARD) else f" {words} "
                )
                automaton.add_word(pattern, (len(pattern), entry))
        automaton.make_automaton()
        return automaton


def with_toxicity(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    The score depends only on the text. Null or empty text scores the same as text with no matches.
    No shuffle is required.
    """
    scored_df = limit_arrow_batch_size(docs).withColumn(
        "score", lexicon.score(whole_text())
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return limit_arrow_batch_size(docs).where(lexicon.score(whole_text()) < threshold)


def hits(automaton: ahocorasick.Automaton, words: Sequence[str]) -> dict[str, float]:
    """Count matches per lexicon entry in normalized words, ignoring those in allowlisted phrases.

    For texts longer than 200 words, counts are divided by ``sqrt(len(words) / 200)``.
    """
    padded_text = f" {' '.join(words)} "
    matches = []
    allowlist_mask = bytearray(len(padded_text))
    for last_index, (length, entry) in (
        automaton.iter(padded_text) if len(automaton) else ()
    ):
        start = last_index + 1 - length
        if entry is None:
            allowlist_mask[start : last_index + 1] = b"\1" * length
        else:
            matches.append((start, last_index + 1, entry))
    counts = Counter(
        entry for start, end, entry in matches if not all(allowlist_mask[start:end])
    )
    length_norm = math.sqrt(max(1.0, len(words) / _FULL_WEIGHT_WORDS))
    return {entry: count / length_norm for entry, count in counts.items()}
