"""Fingerprint documents with weighted MinHash (Ioffe, "Improved Consistent Sampling", 2010).

Each text is treated as a bag of lowercased words weighted by term frequency. Two fingerprints
match at any given position with probability equal to the weighted Jaccard similarity of the
bags: the sum of the minimum weights divided by the sum of the maximum weights.

Terms are counted within each row and sampled in the partial aggregation of the same task, so only
the minimum hashes are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    floor,
    get,
    lit,
    log,
    lower,
    lpad,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loadloom.llm.corpus import WORD_PATTERN, select_keyed_texts, join_document_results
from loadloom.operators.ordered_lists import collect_sorted
from loadloom.scratch import materialize

NUM_SAMPLES = 64
# Samples per aggregated row. Kept small because each hash is evaluated by every aggregate column.
_BAND_SIZE = 8
_LABEL_BITS = 16
_LABEL_MASK = (1 << _LABEL_BITS) - 1
_LABEL_DIGITS = _LABEL_BITS // 4
_MAX_HASH = (1 << 63) - 1
# Sample values are below 32, so this scale fits them into the bits above the label.
_VALUE_SCALE = float(1 << (63 - _LABEL_BITS - 5))
# The minimum value for a text of n words is exponentially distributed with rate n. It exceeds
# _PRUNE_THRESHOLD / n with probability e^-12, which is less likely than a label collision.
_PRUNE_THRESHOLD = 12.0


def compute_fingerprints(docs: DataFrame, samples: int = NUM_SAMPLES) -> DataFrame:
    """Return one row per document with its ``doc`` key and ``fingerprint`` (4 hex digits per sample).

    Identical texts have identical fingerprints. Null texts and texts with no words all share one.
    """
    if samples < 1 or samples % _BAND_SIZE:
        raise ValueError(
            f"the number of samples must be a multiple of {_BAND_SIZE}, unlike {samples}"
        )
    sample = col("sample")

    def min_hash_label(band_offset: int) -> Column:
        min_hash = F.min(
            when(sample % _BAND_SIZE == band_offset, col("bid")).otherwise(_MAX_HASH)
        )
        return lpad(F.hex(min_hash.bitwiseAND(_LABEL_MASK)), _LABEL_DIGITS, "0")

    return (
        _compute_weighted_hashes(_compute_term_weights(docs), samples)
        .groupBy("doc_id", "text_hash", (sample - sample % _BAND_SIZE).alias("band"))
        .agg(lower(concat(*map(min_hash_label, range(_BAND_SIZE)))).alias("labels"))
        .groupBy(struct("doc_id", "text_hash").alias("doc"))
        .agg(
            array_join(collect_sorted(col("labels"), ["band"]), "").alias("fingerprint")
        )
    )


def with_fingerprints(docs: DataFrame, samples: int = NUM_SAMPLES) -> DataFrame:
    """Add a ``fingerprint`` column."""
    fingerprints = materialize(compute_fingerprints(docs, samples))
    return join_document_results(
        docs, fingerprints, lambda result: {"fingerprint": result["fingerprint"]}
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of samples that match between two fingerprints, from 0 to 1."""
    label_pattern = lit(f".{{{_LABEL_DIGITS}}}")
    left_labels, right_labels = (
        regexp_extract_all(column, label_pattern, 0) for column in (left, right)
    )
    matches = F.filter(
        zip_with(left_labels, right_labels, lambda a, b: a == b),
        lambda is_match: is_match,
    )
    return size(matches) / size(left_labels)


def _compute_term_weights(docs: DataFrame) -> DataFrame:
    """Return one row per document and distinct term. A text with no words gets one empty term."""
    words = regexp_extract_all(lower("text"), lit(rf"{WORD_PATTERN}|\A(?=\s*+\z)"), 0)
    hashes = sort_array(transform(words, lambda word: xxhash64(word)))
    terms = col("terms")
    ends = col("ends")
    index = col("index")
    run_ends = F.filter(
        sequence(lit(1), size(terms)),
        lambda end: ~terms[end - 1].eqNullSafe(get(terms, end)),
    )
    term_frequency = col("end") - coalesce(get(ends, index - 1), lit(0))
    return (
        select_keyed_texts(docs)
        .select("doc.*", hashes.alias("terms"))
        .withColumn("ends", run_ends)
        # With a non-outer explode, the optimizer adds a filter that recomputes the arrays.
        .select("*", posexplode_outer(ends).alias("index", "end"))
        .select(
            "doc_id",
            "text_hash",
            coalesce(terms[col("end") - 1], lit(0)).alias("term"),
            coalesce(term_frequency, lit(1)).cast("double").alias("weight"),
            coalesce(size(terms), lit(1)).cast("double").alias("words"),
        )
    )


def _compute_weighted_hashes(terms: DataFrame, samples: int) -> DataFrame:
    """Compute each term's weighted hash (``bid``) for each ``sample``.

    The high bits hold the sample value and the low bits hold a hash of (term, step).

    The algorithm draws r and c from Gamma(2, 1) and a uniform offset b. With r = -ln(u v), the ratio
    b = -ln(u) / r is uniform and independent of r. The step floor(ln(weight) / r + b) is then 0
    whenever weight * v < 1, and the value c / exp(r (step - b + 1)) is c v (u v)^step. Most
    candidates are pruned using a lower bound on this value that requires no logarithm.
    """
    weight = col("weight")
    random_bits = array(*(expr(f"xxhash64(term ^ {seed})") for seed in range(samples)))

    def draw_uniform(shift: int, width: int) -> Column:
        return (
            shiftrightunsigned("bits", shift).bitwiseAND((1 << width) - 1) + 0.5
        ) * 0.5**width

    def pack_hash(value: Column, label: Column) -> Column:
        value_bits = shiftleft(floor(value * _VALUE_SCALE), _LABEL_BITS)
        return coalesce(
            value_bits.bitwiseOR(label.bitwiseAND(_LABEL_MASK)), lit(_MAX_HASH)
        )

    u = draw_uniform(24, 12)
    v = draw_uniform(36, 28)
    product = draw_uniform(0, 12) * draw_uniform(12, 12)
    c, r = -log(product), -log(u * v)
    is_step_zero, step = weight * v < 1, col("step")
    lower_bound = (1 - product) * v * when(is_step_zero, 1.0).otherwise(u / weight)
    nonzero_step_hash = pack_hash(c * v * F.pow(u * v, step), xxhash64("term", step))
    return (
        terms.select("*", posexplode(random_bits).alias("sample", "bits"))
        .where(lower_bound * col("words") < _PRUNE_THRESHOLD)
        .withColumn(
            "step", when(is_step_zero, 0).otherwise(floor(log(weight * v) / r) + 1)
        )
        .withColumn(
            "bid",
            when(step == 0, pack_hash(c * v, col("term"))).otherwise(nonzero_step_hash),
        )
    )
