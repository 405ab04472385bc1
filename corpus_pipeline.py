"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the output of the previous stage and the dataset directory.
All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from loadloom.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    mixing,
    queries,
    toxicity,
)
from loadloom.scratch import materialized
from loadloom.sources.datasets import read_dataset


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon trained on the ``labels`` dataset."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_lexicon(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and line sequences, keeping the first, and drop documents left empty."""
    return _with_char_count(line_dedup.drop_repeated_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with the ``benchmark`` dataset."""
    return decontamination.drop_contaminated(
        docs, read_dataset(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, with one row per document and epoch."""
    return _with_char_count(
        mixing.build_mixed_corpus(queries.allocate_source_mix(mixing.with_sizes(docs)))
    )


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


@materialized
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialized(stage)(spark, docs, sf_dir)
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)
