import re
from itertools import combinations

import pytest

from baleyard.llm.decontamination import (
    SpacedSeeds,
    benchmark_overlaps,
    drop_contaminated,
)
from baleyard.llm.queries import contamination_report
from tests.llm.corpus import as_multiset, make_corpus_df, edge_case_rows, random_text


def make_items_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force(rows, items):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    ngram_to_item = {}
    for item_id, text in sorted(items, key=lambda item: item[0]):
        for pos in range(max(len(tokenize(text)) - 12, len(tokenize(text)) >= 8)):
            ngram_to_item.setdefault(tuple(tokenize(text)[pos : pos + 13]), item_id)
    for doc_id, text in rows:
        tokens = tokenize(text)
        hits = [
            (range(pos, pos + len(ngram)), mismatches, item_id)
            for ngram, item_id in ngram_to_item.items()
            for pos in range(len(tokens) - len(ngram) + 1)
            if (mismatches := sum(a != b for a, b in zip(ngram, tokens[pos:])))
            <= (2 if len(ngram) == 13 else 0)
        ]
        covered = {pos for positions, _, _ in hits for pos in positions}
        spans = [
            sorted(pos for pos in covered if pos - 1 not in covered),
            sorted(pos + 1 for pos in covered if pos + 1 not in covered),
        ]
        min_mismatches = min((mismatches for _, mismatches, _ in hits), default=None)
        yield doc_id, bool(hits), len(covered), list(
            zip(*spans)
        ), min_mismatches, sorted({hit[2] for hit in hits})


def assert_matches_brute_force(spark, rows, items):
    result = benchmark_overlaps(
        make_corpus_df(spark, rows), make_items_df(spark, items)
    ).collect()
    assert as_multiset(
        (*row[:3], list(map(tuple, row.spans)), *row[4:]) for row in result
    ) == as_multiset(brute_force(rows, items))
    return result


def test_detects_up_to_two_substitutions_but_not_three(spark):
    item = random_text(0, 13)
    substitutions = [
        positions for n in range(4) for positions in combinations(range(13), n)
    ]
    texts = [
        " ".join(
            "other" if pos in positions else w for pos, w in enumerate(item.split())
        )
        for positions in substitutions
    ]
    rows = [
        (
            n,
            f"{random_text(n, n % 3, prefix='a')} {text} {random_text(n, n % 2, prefix='b')}",
        )
        for n, text in enumerate(texts)
    ]
    result = assert_matches_brute_force(spark, rows, [(1, item)])
    assert {row.doc_id for row in result if row.contaminated} == {
        n for n, positions in enumerate(substitutions) if len(positions) < 3
    }


def test_small_vocabulary_overlaps_match_brute_force(spark):
    items = [(n, random_text(-n - 1, 6 + 2 * n, 3, "v")) for n in range(8)]
    assert_matches_brute_force(
        spark, [(n, random_text(n + 100, n % 70, 3, "v")) for n in range(120)], items
    )


def test_handles_short_duplicate_and_empty_items_ignoring_case_and_punctuation(spark):
    short = "Größe " + random_text(1, 7)
    too_short = random_text(2, 7)
    long = random_text(3, 40)
    items = [
        (1, short),
        (2, too_short),
        (3, long),
        (3, long),
        (4, long),
        (5, None),
        (6, ""),
    ]
    texts = [
        short.title().replace(" ", ",\n"),
        short.replace("Größe", "x"),
        too_short,
        f"{long} and {long[:120]}",
        None,
    ]
    assert [
        row.contaminated
        for row in sorted(
            assert_matches_brute_force(spark, list(enumerate(texts)), items)
        )
    ] == [1, 0, 0, 1, 0]


def test_handles_item_shared_by_many_documents(spark):
    item = random_text(0, 14)
    assert_matches_brute_force(
        spark,
        [(n, f"{random_text(n, 3, prefix='a')} {item}") for n in range(1500)],
        [(1, item)],
    )


def test_drop_contaminated_scans_full_text_and_preserves_columns(spark):
    rows = edge_case_rows()
    suffix = " ".join(random_text(1, 120_000).split()[-13:])
    clean_rows = [(doc_id, text) for doc_id, text in rows if suffix not in (text or "")]
    result = drop_contaminated(
        make_corpus_df(spark, rows), make_items_df(spark, [(None, suffix)])
    )
    assert len(clean_rows) == len(rows) - 2
    assert as_multiset(result.collect()) == as_multiset(
        make_corpus_df(spark, clean_rows).collect()
    )


def test_drops_all_rows_sharing_a_contaminated_id(spark):
    item = random_text(0, 20)
    rows = [(1, item), (1, "clean"), (None, item), (None, "clean"), (2, "clean")]
    result = drop_contaminated(
        make_corpus_df(spark, rows, extra=[]), make_items_df(spark, [(1, item)])
    )
    assert as_multiset(result.collect()) == [(2, "clean")]


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, random_text(0, 20))])
    assert_matches_brute_force(spark, [(1, random_text(0, 20))], [])


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="spoilt"):
        SpacedSeeds(masks=("1111111",))


def test_report_detects_benchmark_items_without_python_udfs(
    spark, sample_dir, corpus_sql, plans_run
):
    normalize_sql = r"regexp_replace({}.text, '\s+', ' ', 'g')"
    join_condition = (
        f"contains({normalize_sql.format('d')}, {normalize_sql.format('b')})"
    )
    query = (
        f"SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON {join_condition}"
    )
    expected = {doc_id for (doc_id,) in corpus_sql.sql(query).fetchall()}
    actual = {
        row.doc_id
        for row in contamination_report(spark, sample_dir).collect()
        if row.contaminated
    }
    assert expected and expected <= actual and len(actual) <= 1.2 * len(expected)
    assert plans_run and not re.search("Python|Arrow|Pandas", "".join(plans_run))
