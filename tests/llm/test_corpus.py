"""Tests common to all operators: joining results to documents, serialization and README examples."""

import re
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import isnotnull

from loadloom.llm import corpus, jaccard_join, main_text
from loadloom.scratch import materialize
from tests.llm.samples import EDGE_CASE_DOCS, documents
from tests.support import to_multiset, get_executed_plan, get_fixture_dir


@pytest.mark.parametrize(
    ("bound", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcast_and_sort_merge_joins_match_same_rows(
    cluster, monkeypatch, bound, join
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", bound)
    docs_df = documents(cluster, EDGE_CASE_DOCS)
    selected = {*EDGE_CASE_DOCS[:5], EDGE_CASE_DOCS[6]}
    results_df = materialize(corpus.select_keyed_texts(documents(cluster, selected)))
    joined_df = corpus.join_document_results(
        docs_df, results_df, lambda result: {"count": isnotnull(result)}
    )
    assert join in get_executed_plan(joined_df)
    assert to_multiset(joined_df.select("doc_id", "text", "count")) == to_multiset(
        (*r, r in selected) for r in EDGE_CASE_DOCS
    )
    for keep in (True, False):
        filtered_df = corpus.filter_documents(docs_df, results_df, keep).select(
            "doc_id", "text"
        )
        assert to_multiset(filtered_df) == to_multiset(
            row for row in EDGE_CASE_DOCS if (row in selected) == keep
        )


def test_executor_functions_are_pickled_by_value():
    for function in (jaccard_join._join_tile, main_text.leaf_blocks):
        assert cloudpickle.loads(cloudpickle.dumps(function)) is not function


def test_readme_examples_run(spark):
    readme = Path(corpus.__file__).with_name("README.md").read_text()
    namespace = {}
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example.replace("/data/", get_fixture_dir("sf0.001") + "/"), namespace)
    assert namespace["histogram"].first().total_docs == namespace["mix"].count() > 100
