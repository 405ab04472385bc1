"""Test normalization, matching, training and held-out accuracy. All insults are synthetic."""

import math
import random
import zlib

import pytest

from loadloom.literals import create_literal_df
from loadloom.llm import queries
from loadloom.llm.folding import normalize_words
from loadloom.llm.lexicon_learning import learn_lexicon
from loadloom.llm.toxicity import Lexicon, drop_toxic, with_toxicity
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    documents,
    read_fixture_rows,
    preserves_other_columns,
)
from tests.support import to_multiset, get_fixture_dir

LEXICON = Lexicon(
    {"trash": 1.0, "dolt*": 0.5, "go away": 0.2}, exceptions=["trash can"], bias=-1.5
)


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id BIGINT, toxic INT")


def test_normalizes_obfuscated_words_but_not_numbers_or_accents():
    assert normalize_words("TR4$H, trа\u200bsh ｔｒａｓｈ @7r@5h") == ["trash"] * 4
    assert normalize_words("455 $5 año ano") == ["año", "ano"]


def test_score_sums_weights_excluding_exceptions_and_normalizes_by_length(spark):
    expected_weights = {
        "Tr4sh! trash": 2.0,
        "trashy ashtrash": 0.0,
        "the trash-can is trash": 1.0,
        "doltish, go\naway": 0.7,
        "word " * 199_999 + "trash": 1 / math.sqrt(1_000),
    }
    docs_df = documents(spark, [*EDGE_CASE_DOCS, *enumerate(expected_weights)])
    scored_rows = with_toxicity(docs_df, LEXICON).collect()
    for row in scored_rows:
        assert row.score == pytest.approx(
            1 / (1 + math.exp(1.5 - expected_weights.get(row.text, 0)))
        )
        assert row.predicted == (row.score >= 0.3)
    assert to_multiset(drop_toxic(docs_df, LEXICON)) == to_multiset(
        row[:-2] for row in scored_rows if not row.predicted
    )
    assert preserves_other_columns(scored_rows)


def test_learns_stems_and_exceptions_from_deduplicated_examples(spark):
    rng = random.Random(11)

    def make_text(*injected_words):
        return " ".join(
            [*injected_words, *("".join(rng.choices("abcd", k=3)) for _ in range(30))]
        )

    examples = [
        *((make_text("grumb" + suffix), 1) for suffix in "efghijklmnop"),
        *((make_text("grumbasket"), 0) for _ in range(3)),
        *((make_text(), 0) for _ in range(60)),
        *[(make_text("bystander"), 1)] * 5,
        (None, 1),
        (make_text("grumbz"), None),
    ]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels_df = make_labels_df(
        spark, [(None, 1), *((n, toxic) for n, (_, toxic) in enumerate(examples))] * 2
    )
    lexicon = learn_lexicon(docs_df, labels_df)
    unseen_df = documents(spark, [(1, "Grumb0x"), (2, "grumbasket"), (3, "bystander")])
    assert [row.doc_id for row in drop_toxic(unseen_df, lexicon).collect()] == [2, 3]


def test_empty_training_set_predicts_non_toxic(spark):
    lexicon = learn_lexicon(documents(spark, []), make_labels_df(spark, []))
    assert with_toxicity(documents(spark, []), lexicon).collect() == []
    assert (
        with_toxicity(documents(spark, [(1, "trash")]), lexicon).first().predicted == 0
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [n for n in range(80) if zlib.crc32(str(n).encode()) % 4 == 2]
    rows = [(n, f"grumble {'x' * n}") for n in held_out_ids]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_labels_df(spark, [(n, 1) for n in held_out_ids]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scored_df = queries.toxicity_scores(spark, str(tmp_path)).drop("score")
    assert to_multiset(scored_df) == to_multiset((n, True, 0) for n in held_out_ids)


def test_held_out_precision_and_recall(spark):
    labels = dict(read_fixture_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    scored_rows = (
        queries.toxicity_scores(spark, get_fixture_dir("sf0.1"))
        .where("held_out")
        .collect()
    )
    confusion_matrix = to_multiset(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
