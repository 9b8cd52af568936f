import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from baleyard.llm.boosting import BoostedTrees
from baleyard.llm.calibration import Isotonic, Logistic, sigmoid
from baleyard.llm.quality import QualityModel, SupportVectors, log_count_ratios
from baleyard.llm.queries import quality_scores, toxicity_scores
from baleyard.llm.toxicity import ToxicityModel
from baleyard.llm.toxicity_features import features
from baleyard.llm.training import sample_labelled_docs
from tests.llm.corpus import (
    as_multiset,
    make_corpus_df,
    edge_case_rows,
    get_physical_plan,
    random_text,
)

NO_TERMS = np.empty(0, np.uint64)


def make_labels_df(spark, rows):
    return spark.createDataFrame(
        [(doc_id, label, label) for doc_id, label in rows],
        "doc_id long, toxic int, quality int",
    )


def abusive(n):
    """Generate synthetic toxic text with lexicon insults, obfuscated insults or invented ones sharing a stem."""
    rng = random.Random(n)
    words = random_text(n, 20 + n % 100).split()
    insults = (
        ["idiot", "moron"],
        ["1d10t", "m0r0n"],
        [f"grobnak{suffix}" for suffix in range(99)],
    )[n % 3]
    for _ in range(2 + len(words) // 40):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def junk(n):
    """Generate low-quality text: a pipe-delimited menu, all-caps exclamations or repeated words."""
    words = random_text(n, 20 + n % 100).split()
    return (
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words for _ in range(5)),
    )[n % 3]


def make_corpus_rows(make_bad_text):
    return [
        (n, make_bad_text(n) if n % 5 == 0 else random_text(n, 20 + n % 100))
        for n in range(900)
    ]


@pytest.fixture(scope="module")
def toxicity(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (1, None),
        (None, 1),
        (5, 1),
        (9000, 0),
        (9009, 0),
    ]
    return ToxicityModel.fit(
        make_corpus_df(spark, make_corpus_rows(abusive) + edge_case_rows()),
        make_labels_df(spark, labels),
    )


@pytest.fixture(scope="module")
def quality(spark):
    labels = [(n, int(n % 5 != 0)) for n in range(600)] + [
        (1, None),
        (None, 1),
        (5, 0),
        (9000, 0),
        (9009, 1),
    ]
    return QualityModel.fit(
        make_corpus_df(spark, make_corpus_rows(junk) + edge_case_rows()),
        make_labels_df(spark, labels),
    )


def test_drops_only_toxic_held_out_documents(spark, toxicity):
    rows = make_corpus_rows(abusive)[600:] + edge_case_rows()
    clean_rows = [
        (doc_id, text) for doc_id, text in rows if doc_id not in range(600, 900, 5)
    ]
    assert as_multiset(
        toxicity.drop_toxic(make_corpus_df(spark, rows)).collect()
    ) == as_multiset(make_corpus_df(spark, clean_rows).collect())


def test_low_quality_held_out_documents_score_low(spark, quality):
    scores = quality.score_documents(
        make_corpus_df(spark, make_corpus_rows(junk)[600:])
    ).collect()
    assert {doc_id for doc_id, score in scores if score < 0.3} == set(
        range(600, 900, 5)
    )


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_score_depends_only_on_text(spark, request, name):
    model = request.getfixturevalue(name)
    rows = edge_case_rows()
    expected = [
        (doc_id, round(model.probabilities(pa.array([text or ""]))[0].item(), 9))
        for doc_id, text in rows
    ]
    scores = model.score_documents(make_corpus_df(spark, rows)).collect()
    assert as_multiset(
        (doc_id, round(score, 9)) for doc_id, score in scores
    ) == as_multiset(expected)
    assert all(0 <= score <= 1 for _, score in scores)
    assert model.score_documents(make_corpus_df(spark, [])).collect() == []
    assert "Exchange" not in get_physical_plan(
        model.score_documents(spark.range(1).selectExpr("id AS doc_id", "'a' AS text"))
    )


@pytest.mark.parametrize("kind", [ToxicityModel, QualityModel])
@pytest.mark.parametrize(("label", "score"), [(None, 0.5), (0, 0), (1, 1)])
def test_fit_handles_missing_labels_or_single_class(spark, kind, label, score):
    model = kind.fit(
        make_corpus_df(spark, make_corpus_rows(junk)[:60]),
        make_labels_df(spark, [(n, label) for n in range(60)]),
    )
    assert model.probabilities(pa.array(["", random_text(0, 50)])) == pytest.approx(
        [score] * 2, abs=0.05
    )


@pytest.mark.parametrize(
    ("report", "label"), [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_reports_are_accurate_on_held_out_data_without_label_leakage(
    spark, sample_dir, corpus_sql, tmp_path, report, label
):
    rows = report(spark, sample_dir).collect()
    true_labels = dict(corpus_sql.sql(f"SELECT doc_id, {label} FROM labels").fetchall())
    modulus, remainder = (3, 1) if label == "toxic" else (5, 0)
    held_out = {
        row.doc_id
        for row in rows
        if zlib.crc32(str(row.doc_id).encode()) % modulus == remainder
    }
    assert held_out == {row.doc_id for row in rows if row.held_out}
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.93
    )

    flipped_labels = {
        "doc_id": list(true_labels),
        label: [value ^ (doc_id in held_out) for doc_id, value in true_labels.items()],
    }
    pq.write_table(pa.table(flipped_labels), tmp_path / "labels.parquet")
    corpus_sql.sql("SELECT doc_id, text FROM documents ORDER BY text").write_parquet(
        str(tmp_path / "documents.parquet")
    )
    assert as_multiset(report(spark, str(tmp_path)).collect()) == as_multiset(rows)


def test_sample_respects_size_limit_without_truncating_text(spark):
    rows = make_corpus_rows(junk)
    labels_df = make_labels_df(spark, [(n, 1) for n in range(5000)])
    sample = sample_labelled_docs(
        make_corpus_df(spark, rows * 2), labels_df, labels_df.toxic, 50
    ).collect()
    assert len(sample) == 50 and {row.text for row in sample} <= {
        text for _, text in rows
    }


def test_extracts_toxicity_features_per_document():
    # The insults are synthetic test data.
    texts = [
        "Ask you",
        "idiot",
        "YOU are an idiot!!",
        "sooo st*pid, m0ron",
        None,
        random_text(0, 99_999) + " idiot",
    ]
    actual = {
        name: values.tolist()
        for name, values in features(pa.array(texts), NO_TERMS).items()
    }
    assert actual["insult_rate"] == [0, 1, 1 / 4, 0, 0, 1 / 100_000]
    assert actual["aimed_count"] == [0, 0, 1, 0, 0, 0]
    assert actual["proximity"] == [0, 0, 1 / 4 / 4, 0, 0, 0]
    assert actual["capitals_rate"] == [1 / 6, 0, 3 / 13, 0, 0, 0]
    assert actual["exclaiming_rate"] == [0, 0, 2 / 4, 0, 0, 0]
    assert actual["disguised_count"] == [0, 0, 0, 1, 0, 0]
    assert actual["masked_letters_rate"] == [0, 0, 0, 2 / 4, 0, 0]
    assert actual["stretched_letters_rate"] == [0, 0, 0, 1 / 4, 0, 0]


def test_boosted_trees_learn_feature_interaction():
    points = np.random.default_rng(0).random((3000, 3))
    labels = (points[:, 0] > 0.3) ^ (points[:, 1] > 0.6)
    margins = BoostedTrees.fit(points[:2000], labels[:2000]).margins(points[2000:])
    assert np.mean((margins > 0) == labels[2000:]) > 0.97


def test_isotonic_regression_matches_minimax_formula():
    rng = np.random.default_rng(0)
    margins = rng.integers(0, 30, 2000).astype(float)
    labels = rng.random(2000) < margins / 40

    def mean_label(low, high):
        return labels[(margins >= low) & (margins <= high)].mean()

    expected = [
        max(min(mean_label(low, high) for high in range(i, 30)) for low in range(i + 1))
        for i in range(30)
    ]
    assert Isotonic.fit(margins, labels)(np.arange(30)) == pytest.approx(
        expected, abs=0.002
    )


def test_logistic_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    model = Logistic.fit(margins, rng.random(20_000) < sigmoid(3 * margins - 1))
    assert (model.slope, model.intercept) == pytest.approx((3, -1), abs=0.15)


def test_coordinate_descent_converges_to_hinge_loss_optimum():
    rng = np.random.default_rng(0)
    feature_matrix = rng.random((80, 12)) < 0.5
    labels = feature_matrix[:, :3].sum(axis=1) + rng.normal(0, 0.5, 80) > 1.5
    sparse_rows = [np.flatnonzero(row) for row in feature_matrix]
    signs = np.where(labels, 1, -1)
    pos_counts = feature_matrix[labels].sum(axis=0) + 1
    neg_counts = feature_matrix[~labels].sum(axis=0) + 1
    ratios = np.log(pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum()))
    assert log_count_ratios(sparse_rows, labels)[:12] == pytest.approx(ratios)

    signed_features = signs[:, None] * np.column_stack(
        [
            feature_matrix * ratios / np.sqrt(feature_matrix.sum(axis=1))[:, None],
            np.ones(80),
        ]
    )
    duals = np.zeros(80)
    for _ in range(20_000):
        duals = np.clip(
            duals - 0.01 * (signed_features @ (duals @ signed_features) - 1), 0, 1
        )
    model = SupportVectors.fit(sparse_rows, labels, cost=1)
    weights = np.append(model.weights[:12] / ratios, model.bias)
    primal = (
        weights @ weights / 2
        + np.maximum(1 - signs * model.margins(sparse_rows), 0).sum()
    )
    assert primal == pytest.approx(
        duals.sum() - (duals @ signed_features) @ (duals @ signed_features) / 2,
        rel=0.02,
    )
