"""Learn a toxicity lexicon from labelled documents.

Spark computes the document frequency of each word and stem in toxic and clean documents. Entries
that skew toxic are matched against the examples and weighted jointly by sparse logistic regression.
As a result, an ambiguous word has too little weight to flag a text on its own, and rare words that
appear in toxic texts by chance get little or no weight.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    arrow_udf,
    bool_or,
    broadcast,
    col,
    concat,
    count_if,
    exists,
    explode_outer,
    flatten,
    left,
    lit,
    split,
    transform,
    xxhash64,
)

from loadloom.llm.corpus import limit_arrow_batch_size, whole_text
from loadloom.llm.folding import normalize_words
from loadloom.llm.toxicity import ALLOWLISTED_PHRASES, STEM_WILDCARD, Lexicon, hits
from loadloom.scratch import materialize, scratch_released

_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_DOC_FREQUENCY = 3
# L1 and L2 regularization strengths. The L1 penalty drives most weights to zero.
_LASSO, _RIDGE = 0.25, 0.2
_NUM_ITERATIONS = 400


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    max_entries: int = 5_000,
) -> Lexicon:
    """Fit a lexicon on at most ``max_labelled`` IDs from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    IDs are sampled by hash. Null IDs and labels are ignored, an ID with conflicting labels is toxic,
    and texts are deduplicated. ``max_entries`` caps both the entries and the learned exceptions
    (benign words that start with a toxic stem). Without toxic examples the lexicon has no entries.
    """
    entry = col("entry")
    toxic_count = col("in_toxic")
    clean_count = col("in_clean")
    with scratch_released():
        examples = materialize(
            _sample_training_examples(
                limit_arrow_batch_size(docs), labels, max_labelled
            )
        )
        words = array_distinct(split("words", " "))
        counts = materialize(
            examples.select("toxic", words.alias("words"))
            .withColumn("entry", explode_outer(_with_stems(col("words"))))
            .groupBy(entry)
            .agg(count_if("toxic"), count_if(~col("toxic")))
            .toDF("entry", "in_toxic", "in_clean")
        )

        def collect_top_entries(df: DataFrame, frequency: Column) -> list[str]:
            top_entries = (
                df.where(frequency >= _MIN_DOC_FREQUENCY)
                .orderBy(frequency.desc(), entry)
                .limit(max_entries)
            )
            return [row.entry for row in top_entries.collect()]

        candidates = collect_top_entries(
            counts.where(toxic_count >= clean_count), toxic_count
        )
        stems = [
            candidate for candidate in candidates if candidate.endswith(STEM_WILDCARD)
        ]
        has_stem = exists(
            _stems(concat(entry, lit(" "))), lambda stem: stem.isin(stems)
        )
        benign_words = counts.where(
            (clean_count > 2 * toxic_count) & ~entry.endswith(STEM_WILDCARD) & has_stem
        )
        exceptions = (
            *ALLOWLISTED_PHRASES,
            *collect_top_entries(benign_words, clean_count),
        )
        weights, bias = _fit_weights(
            _count_hits(examples, candidates, exceptions), len(candidates)
        )
    entry_weights = {
        candidate: float(weight)
        for candidate, weight in zip(candidates, weights)
        if weight > 0
    }
    return Lexicon(entry_weights, exceptions, bias)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample labelled texts and return their distinct normalized ``words`` with a ``toxic`` label."""

    @arrow_udf("string")
    def normalize_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [" ".join(normalize_words(text.as_py())) for text in texts], pa.string()
        )

    sampled_labels = (
        labels.where(col("doc_id").isNotNull() & col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("int") == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(normalize_texts(whole_text()).alias("words"))
        .agg(bool_or("toxic").alias("toxic"))
    )


def _with_stems(words: Column) -> Column:
    return array_union(words, flatten(transform(words, _stems)))


def _stems(word: Column) -> Column:
    lengths = F.filter(lit(list(_STEM_LENGTHS)), lambda length: length < F.length(word))
    return transform(
        lengths, lambda length: concat(left(word, length), lit(STEM_WILDCARD))
    )


def _count_hits(
    examples: DataFrame, entries: list[str], exceptions: tuple[str, ...]
) -> pa.Table:
    """Return each example's ``toxic`` label, ``entries`` indices and ``hits`` in deterministic order."""
    lexicon = Lexicon(dict.fromkeys(entries, 0.0), exceptions)
    entry_to_index = {entry: index for index, entry in enumerate(entries)}

    def count_batch_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            batch_hits = [
                hits(automaton, words.as_py().split()) for words in batch["words"]
            ]
            indices = pa.array(
                [[entry_to_index[e] for e in row_hits] for row_hits in batch_hits],
                pa.list_(pa.int64()),
            )
            hit_values = pa.array(
                [list(row_hits.values()) for row_hits in batch_hits],
                pa.list_(pa.float64()),
            )
            columns = [batch["key"], batch["toxic"], indices, hit_values]
            yield pa.record_batch(columns, ["key", "toxic", "entries", "hits"])

    keyed_examples = examples.select(xxhash64("words").alias("key"), "toxic", "words")
    schema = "key bigint, toxic boolean, entries array<bigint>, hits array<double>"
    return keyed_examples.mapInArrow(count_batch_hits, schema).toArrow().sort_by("key")


def _fit_weights(examples: pa.Table, num_entries: int) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias using projected gradient ascent."""
    entry_lists = examples["entries"].combine_chunks()
    entry_indices = entry_lists.flatten().to_numpy()
    example_indices = entry_lists.value_parent_indices().to_numpy()
    hit_values = examples["hits"].combine_chunks().flatten().to_numpy()
    labels = examples["toxic"].to_numpy().astype(float)
    initial_params = np.append(np.zeros(num_entries), Lexicon({}).bias)
    params = initial_params.copy()
    squared_gradients = np.full(num_entries + 1, 1e-8)
    for _ in range(_NUM_ITERATIONS):
        logits = params[-1] + np.bincount(
            example_indices, hit_values * params[entry_indices], len(labels)
        )
        residuals = labels - (1 + np.tanh(logits / 2)) / 2
        weight_gradient = (
            np.bincount(
                entry_indices, hit_values * residuals[example_indices], num_entries
            )
            - _LASSO
        )
        gradient = np.append(weight_gradient, residuals.sum()) - _RIDGE * (
            params - initial_params
        )
        squared_gradients = 0.98 * squared_gradients + gradient**2
        params += gradient / np.sqrt(squared_gradients + 1)
        params[:-1] = params[:-1].clip(0)
    return params[:-1], float(params[-1])
