"""Tests for filtering documents by an ID list that is too large to broadcast."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from baleyard.llm.mixing import DomainModel, MixtureConfig, mix_documents
from baleyard.llm.runtime import prefilter_docs, with_ids, without_ids

BROADCAST_LIMIT_TARGET = "baleyard.operators.joins._MOST_BROADCAST_ROWS"


@pytest.fixture
def long_lists(monkeypatch):
    monkeypatch.setattr(BROADCAST_LIMIT_TARGET, -1)


@pytest.mark.parametrize(
    "listed", [[], [None, -3, 5, 5, 999, *range(0, 200, 3)]], ids=["empty", "odd"]
)
def test_filters_are_exact_with_null_ids_duplicate_ids_and_conflicting_columns(
    spark, long_lists, listed
):
    doc_ids = [None, None, -3, 5, 7, *range(200)]
    conflicting_columns = dict.fromkeys(
        ["long_id", "listed_id", "_word", "_word_no", "_filter", "a.b"], F.lit("x")
    )
    docs = spark.createDataFrame([(n,) for n in doc_ids], "doc_id int").withColumns(
        conflicting_columns
    )
    ids_df = spark.createDataFrame([(n,) for n in listed], "doc_id long")
    matched_counts = Counter(n for n in doc_ids if n is not None and n in listed)
    for filter_fn, expected in (
        (with_ids, matched_counts),
        (without_ids, Counter(doc_ids) - matched_counts),
    ):
        result = filter_fn(docs, ids_df)
        assert result.dtypes == docs.dtypes
        assert Counter(row.doc_id for row in result.collect()) == expected


def test_prefilter_has_low_false_positive_rate(spark, long_lists):
    result = prefilter_docs(
        spark.range(100_000).toDF("doc_id"), spark.range(0, 100_000, 10).toDF("doc_id")
    )
    n_candidates = result.likely.count()
    assert (
        10_000 <= n_candidates < 10_250
        and result.unlisted.count() == 100_000 - n_candidates
    )


def test_mix_is_identical_with_and_without_broadcast_join(spark, monkeypatch):
    rows = [(n, "red green blue" if n % 4 else "one two three") for n in range(80)]
    rows += [(None, "red " * n) for n in range(9)] + [
        (1, "one two"),
        (2, None),
        rows[3],
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    model = DomainModel.fit(
        docs, spark.range(80).selectExpr("id AS doc_id", "id % 4 = 0 AS domain")
    )
    mixture = MixtureConfig({"true": 1, "false": 1}, max_rate=1.5, max_steps=3)
    expected = Counter(mix_documents(docs, model, mixture).collect())
    assert expected - Counter(rows) and Counter(rows) - expected
    monkeypatch.setattr(BROADCAST_LIMIT_TARGET, -1)
    assert Counter(mix_documents(docs, model, mixture).collect()) == expected
