"""Test that each pipeline stage removes only the bad data injected for it. Texts are synthetic."""

import random

import corpus_pipeline
from loadloom.literals import create_literal_df
from tests.llm import plain
from tests.llm.samples import generate_words

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def test_removes_injected_bad_data_and_mixes_clean_documents(spark, tmp_path):
    rng = random.Random(16)
    clean_docs = {
        n: " ".join(generate_words(rng, 80, vocabulary=300)) for n in range(60)
    }
    benchmark_text = " ".join(generate_words(rng, 12))
    injected_docs = {
        **{
            n: " ".join(["grumble", *generate_words(rng, 20, vocabulary=300)])
            for n in range(100, 112)
        },
        120: clean_docs[0],
        121: f"my own words\n{clean_docs[1]}",
        122: f"{clean_docs[2]} again",
        123: f"it asks: {benchmark_text}",
        124: None,
        125: "a new opening\nmy own words",
    }
    tables = {
        "documents": (
            [
                (n, t, None, "web", None)
                for n, t in (clean_docs | injected_docs).items()
            ],
            DOCUMENT_SCHEMA,
        ),
        "labels": (
            [(n, int(n >= 100)) for n in range(112)],
            "doc_id BIGINT, toxic INT",
        ),
        "benchmark": ([(1, benchmark_text)], "item_id BIGINT, text STRING"),
    }
    for name, (rows, schema) in tables.items():
        create_literal_df(spark, rows, schema).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    mixed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected_docs = clean_docs | {121: "my own words", 125: "a new opening"}
    assert {
        row.doc_id: row.text for row in mixed_rows if row.epoch == 1
    } == expected_docs
    word_count = sum(len(plain.split_words(text)) for text in expected_docs.values())
    assert (
        abs(
            sum(len(plain.split_words(row.text)) for row in mixed_rows)
            - 1.5 * word_count
        )
        <= 0.5
    )
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
