import re
from collections import Counter

import numpy as np
import pytest

from baleyard.llm.mixing import DomainModel, MixtureConfig, mix_documents, mixing_rates
from baleyard.llm.queries import language_mix_rates
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_corpus_df,
    edge_case_rows,
    random_text,
    split_words,
)

DOMAINS = ["web"] * 7 + ["code"] * 2 + ["law"]
SINGLE_DOMAIN_DOCS = [
    (n, random_text(n, 3 + n % 40, 60, DOMAINS[n % 10])) for n in range(1500)
]
MIXED_DOMAIN_DOCS = [
    (n, f"{random_text(n, 20, 60, 'web')}\n{random_text(n, 20, 60, 'law')}")
    for n in range(1500, 1700)
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, domain string")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, DOMAINS[n % 10]) for n in range(500)] + [
        (1, "web"),
        (2, None),
        (None, "law"),
        (10**6, "lost"),
    ]
    return DomainModel.fit(
        make_corpus_df(spark, SINGLE_DOMAIN_DOCS),
        make_labels_df(spark, labels),
        max_rows=400,
    )


def token_matrix(rates, domains):
    return np.array(
        [
            [row.n_rows * row.n_tokens * row.posteriors[d] for row in rates]
            for d in domains
        ]
    )


def expected_tokens(rates, domains):
    return token_matrix(rates, domains) @ [row.rate for row in rates]


def test_expected_and_sampled_token_totals_match_targets(spark, model):
    mixture = MixtureConfig(
        {"code": 2, "law": 2, "web": 1, "absent": 5}, total_tokens=30_000, max_rate=4
    )
    rates = sorted(
        mixing_rates(
            make_corpus_df(spark, SINGLE_DOMAIN_DOCS + MIXED_DOMAIN_DOCS),
            model,
            mixture,
        ).collect()
    )
    assert model.domains == ["code", "law", "web"]
    assert expected_tokens(rates, model.domains) == pytest.approx(
        [12_000, 12_000, 6_000], rel=2e-3
    )
    sampled_tokens = token_matrix(rates, model.domains) @ [
        row.n_copies for row in rates
    ]
    assert sampled_tokens == pytest.approx([12_000, 12_000, 6_000], rel=0.15)
    assert all(0 <= row.rate <= 4 and abs(row.n_copies - row.rate) < 1 for row in rates)
    assert [row.domain for row in rates[500:1500]] == DOMAINS * 100
    # Mixed-domain texts are equally likely under both domains, so the posterior odds equal the 1:7 prior odds.
    assert [row.posteriors["law"] for row in rates[1500:]] == pytest.approx(
        [1 / 8] * 200, abs=0.02
    )


def test_infeasible_targets_yield_least_squares_solution(spark, model):
    mixture = MixtureConfig({"law": 1}, total_tokens=10_000, tolerance=1e-3)
    rates = mixing_rates(
        make_corpus_df(spark, SINGLE_DOMAIN_DOCS + MIXED_DOMAIN_DOCS), model, mixture
    ).collect()
    tokens = token_matrix(rates, model.domains)
    targets = np.array([0, 10_000, 0])
    available = tokens.sum(axis=1)
    optimal_rates = np.zeros(len(rates))
    for _ in range(20):
        for n, doc_tokens in enumerate(tokens.T):
            optimal_rates[n] = np.clip(
                optimal_rates[n]
                - doc_tokens
                / available
                @ (tokens @ optimal_rates - targets)
                / (doc_tokens / available @ doc_tokens),
                0,
                1,
            )
    actual_loss, optimal_loss = (
        ((totals - targets) ** 2 / available).sum()
        for totals in (expected_tokens(rates, model.domains), tokens @ optimal_rates)
    )
    assert actual_loss == pytest.approx(optimal_loss, rel=0.02)


def test_edge_case_rows_have_full_token_counts_and_are_upsampled_by_rate(spark, model):
    rows = SINGLE_DOMAIN_DOCS[:100] + edge_case_rows()
    mixture = MixtureConfig(temperature=1, total_tokens=600_000, max_rate=3)
    rates = mixing_rates(make_corpus_df(spark, rows), model, mixture).collect()
    assert {(r.doc_id, r.n_tokens): r.n_rows for r in rates} == Counter(
        (n, len(split_words(t))) for n, t in rows
    )
    assert all(sum(row.posteriors.values()) == pytest.approx(1) for row in rates)
    mixed_df = mix_documents(make_corpus_df(spark, rows, 5), model, mixture)
    assert mixed_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    copy_counts = Counter(
        (row.doc_id, len(split_words(row.text)), *row[2:]) for row in mixed_df.collect()
    )
    assert copy_counts == {
        (r.doc_id, r.n_tokens, *CONFLICTING_COLUMNS): r.n_rows * r.n_copies
        for r in rates
    }


def test_empty_input_and_empty_labels(spark, model):
    assert mix_documents(make_corpus_df(spark, []), model).collect() == []
    empty_model = DomainModel.fit(
        make_corpus_df(spark, SINGLE_DOMAIN_DOCS[:5]), make_labels_df(spark, [])
    )
    rates = mixing_rates(
        make_corpus_df(spark, SINGLE_DOMAIN_DOCS[:5]), empty_model
    ).select("domain", "rate", "n_copies")
    assert list(map(tuple, rates.collect())) == [(None, 1.0, 1)] * 5


def test_report_applies_temperature_sampling_without_python_udfs(
    spark, sample_dir, corpus_sql, plans_run
):
    rates = (
        language_mix_rates(spark, sample_dir).selectExpr("*", "1 AS n_rows").collect()
    )
    holdout_langs = dict(
        corpus_sql.sql(
            "SELECT doc_id, lang FROM documents ANTI JOIN labels USING (doc_id)"
        ).fetchall()
    )
    assert (
        np.mean(
            [
                row.domain == holdout_langs[row.doc_id]
                for row in rates
                if row.doc_id in holdout_langs
            ]
        )
        > 0.93
    )
    languages = sorted(rates[0].posteriors)
    target_weights = token_matrix(rates, languages).sum(axis=1) ** 0.7
    mixed_tokens = expected_tokens(rates, languages)
    assert mixed_tokens / mixed_tokens.sum() == pytest.approx(
        target_weights / target_weights.sum(), abs=0.002
    )
    assert plans_run and not re.search("Python|Arrow|Pandas", "".join(plans_run))
