from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from baleyard.llm.fingerprints import Fingerprinter, probed_bin
from baleyard.llm.words import TokenizedTexts
from tests.llm.corpus import (
    apply_random_edits,
    make_corpus_df,
    edge_case_rows,
    get_physical_plan,
    random_text,
    make_shingles,
)


def compute_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint(F.col("a")), fingerprinter.fingerprint(F.col("b"))
    )
    return np.array([value for (value,) in pairs_df.select(similarity).collect()])


@pytest.mark.parametrize("n_words", [2, 9, 40, 900])
def test_densification_fills_empty_bins_in_probe_order(n_words):
    texts = pa.array([random_text(n_words, n_words)])
    min_hashes = {}
    for value in TokenizedTexts(texts).hashes.shingles(5).values.tolist():
        min_hashes[value % 64] = min(value, min_hashes.get(value % 64, value))

    def find_source_bin(empty_bin):
        probes = (
            int(probed_bin(np.array([empty_bin]), attempt, 64)[0])
            for attempt in count(1)
        )
        return next(candidate for candidate in probes if candidate in min_hashes)

    expected = [
        min_hashes[bin_id if bin_id in min_hashes else find_source_bin(bin_id)]
        for bin_id in range(64)
    ]
    assert Fingerprinter(n_bins=64).bin_values(texts)[0].tolist() == expected


@pytest.mark.parametrize(("bits", "most_error"), [(1, 0.07), (4, 0.045)])
def test_jaccard_similarity_estimate_is_unbiased(spark, bits, most_error):
    texts = [random_text(n, (30, 200, 2000)[n % 3]) for n in range(240)]
    pairs = [
        (text, apply_random_edits(text, n, 1 + len(text) // (100 + 3 * n)))
        for n, text in enumerate(texts)
    ]
    shingle_sets = [(make_shingles(a, 5), make_shingles(b, 5)) for a, b in pairs]
    errors = compute_similarities(spark, pairs, Fingerprinter(bits=bits)) - [
        len(a & b) / len(a | b) for a, b in shingle_sets
    ]
    assert abs(errors.mean()) < 0.012
    assert errors.std() < most_error


def test_unrelated_short_texts_have_low_similarity(spark):
    assert (
        compute_similarities(
            spark, [(f"a{n}", f"b{n}") for n in range(300)] + [("", "a")]
        ).max()
        < 0.1
    )


def test_long_texts_are_not_truncated(spark):
    prefix = random_text(0, 60_000)
    assert compute_similarities(
        spark, [(prefix, f"{prefix} {random_text(1, 60_000)}")]
    )[0] == pytest.approx(0.5, abs=0.12)


def test_edge_case_fingerprints_match_iff_shingle_sets_match(spark):
    # Exclude doc 9010: one extra word after 120,000 is too small a change for a fingerprint to detect.
    rows = [
        (doc_id, text)
        for doc_id, text in edge_case_rows()
        if doc_id != 9010 and (doc_id or not text)
    ]
    result = (
        Fingerprinter().fingerprint_documents(make_corpus_df(spark, rows)).collect()
    )
    pairs = {
        (frozenset(make_shingles(dict(rows)[doc_id], 5)), bytes(value))
        for doc_id, value in result
    }
    assert len(result) == len(rows)
    assert (
        len(pairs)
        == len({shingles for shingles, _ in pairs})
        == len({value for _, value in pairs})
    )
    assert {len(value) for _, value in pairs} == {128}


def test_handles_empty_input_and_null_fingerprints_and_avoids_shuffle(spark):
    fingerprinter = Fingerprinter()
    assert (
        fingerprinter.fingerprint_documents(make_corpus_df(spark, [])).collect() == []
    )
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    result = fingerprinter.fingerprint_documents(docs)
    assert (
        result.select(
            fingerprinter.likeness(result.fingerprint, F.lit(None).cast("binary"))
        ).first()[0]
        is None
    )
    assert "Exchange" not in get_physical_plan(result)
