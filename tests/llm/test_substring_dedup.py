import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from baleyard.llm.queries import repeated_passage_report, get_report_sql
from baleyard.llm.repeats import Occurrences, DuplicateHashSearch
from baleyard.llm.substring_dedup import greedy_factors, remove_repeated_passages
from baleyard.llm.words import TokenizedTexts
from tests.llm.corpus import (
    as_multiset,
    apply_random_edits,
    make_corpus_df,
    edge_case_rows,
    random_text,
    split_words,
)


def brute_force_dedup(rows, width):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, ngram in enumerate_ngrams(split_words(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        match_starts = [
            pos
            for pos, ngram in enumerate_ngrams(words)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed = {pos + offset for pos in match_starts for offset in range(width)}
        span_starts = sorted(pos for pos in removed if pos - 1 not in removed)
        span_ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), list(
            zip(span_starts, span_ends)
        ), kept_text


def assert_matches_brute_force(spark, rows, width=13, **options):
    result = remove_repeated_passages(
        make_corpus_df(spark, rows), width, **options
    ).collect()
    actual = [(*row[:3], list(map(tuple, row.spans)), row.kept_text) for row in result]
    assert as_multiset(actual) == as_multiset(brute_force_dedup(rows, width))


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    passage = random_text(0, 60)
    base = random_text(3, 700)
    texts = [
        f"{random_text(n, n % 30)}\n{passage}\t{random_text(-n, n % 7)}"
        for n in range(900)
    ]
    texts += [apply_random_edits(base, n, n) for n in range(40)] + [
        base.upper(),
        random_text(5, 12),
        random_text(5, 12),
        random_text(5, 13),
    ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_case_rows()])


@pytest.mark.parametrize(("n_kinds", "width"), [(2, 13), (4, 5), (400, 1)])
def test_handles_overlapping_matches_in_small_vocabulary(spark, n_kinds, width):
    rows = [(n // 2, random_text(n, n % 90, n_kinds)) for n in range(200)]
    assert_matches_brute_force(spark, rows, width, block_words=7)


def test_keep_layout_preserves_whitespace_in_remaining_text(spark):
    expected_by_input = {
        "a b c": "a b c",
        " é\n\na  b c\ty\n": " é\n\ny\n",
        "x a b c ": "x ",
        "a b c\n": "",
        " \n": " \n",
    }
    result = remove_repeated_passages(
        make_corpus_df(spark, list(enumerate(expected_by_input)), 2),
        3,
        keep_layout=True,
    )
    assert [row.kept_text for row in sorted(result.collect())] == list(
        expected_by_input.values()
    )


def test_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_greedy_factors_selects_longest_matches_within_text_boundaries():
    text = TokenizedTexts(pa.array(["a b c d e f g x h i j"])).hashes
    reference = TokenizedTexts(
        pa.array(["a b c", "a b c d e", "c d e", "d e f", "e f g", "h i"])
    ).hashes
    assert list(greedy_factors(text, reference, np.zeros(6, int), 3)) == [
        (0, 5),
        (4, 3),
    ]


def test_finds_all_duplicates_across_multiple_shuffles(spark):
    def extract_occurrences(batch):
        word_hashes = TokenizedTexts(batch["text"]).hashes
        return Occurrences(
            word_hashes.values,
            batch["doc_id"].to_numpy()[word_hashes.owners],
            word_hashes.positions,
        )

    def build_match_table(later, earlier):
        return pa.table(
            [later.doc_ids, later.tags, earlier.doc_ids, earlier.tags], schema=schema
        )

    schema = pa.schema(
        dict.fromkeys(["doc_id", "at", "earlier_id", "earlier_at"], pa.int64())
    )
    texts = {
        (n - 100) * 2**55: f"common {random_text(n, 20, 3000)}" for n in range(200)
    }
    search = DuplicateHashSearch(
        extract_occurrences, build_match_table, schema, group_size=150, fan_out=4
    )
    matches = search.run(
        make_corpus_df(spark, list(texts.items()), 6, extra=[]), 4200
    ).collect()

    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        for pos, word in enumerate(text.split()):
            inverted_index[word].append((doc_id, pos))
    expected = {
        (word, doc_id)
        for word, postings in inverted_index.items()
        for doc_id, _ in postings
        if doc_id > postings[0][0]
    }
    assert {
        (texts[row.doc_id].split()[row.at], row.doc_id) for row in matches
    } == expected
    assert all(
        b < a and texts[a].split()[i] == texts[b].split()[j] for a, i, b, j in matches
    )
    assert {
        postings[0]
        for postings in inverted_index.values()
        if postings[-1][0] > postings[0][0]
    } <= {row[2:] for row in matches}


def test_report_matches_reference_sql(spark, sample_dir, corpus_sql):
    expected = corpus_sql.sql(get_report_sql("repeated_passage_report")).fetchall()
    assert as_multiset(
        repeated_passage_report(spark, sample_dir).collect()
    ) == as_multiset(expected)
