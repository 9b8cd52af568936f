import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from baleyard.llm.words import TokenizedTexts, fast_isin, slices_by_weight
from tests.llm.corpus import make_shingles, split_words

TEXTS = st.lists(st.none() | st.text("abAB \t\n\x0b\x1c\0é🙂", max_size=60), max_size=8)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS)
def test_tokens_and_hashes_match_regex_tokenizer(texts):
    words = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    assert words.joined().to_pylist() == [
        " ".join(tokens).encode() for tokens in expected
    ]
    leading_whitespace = [
        re.match(r"[ \t-\r]*", text or "")[0].encode() for text in texts
    ]
    assert (
        words.without(np.ones(len(words.starts), bool)).to_pylist()
        == leading_whitespace
    )
    all_tokens = sum(expected, [])
    hashes = words.hashes.values.tolist()
    assert (
        len(set(all_tokens))
        == len(set(hashes))
        == len(set(zip(all_tokens, hashes, strict=True)))
    )


@hypothesis_settings
@given(TEXTS, st.integers(1, 4))
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    hashed = (
        TokenizedTexts(pa.array(texts, pa.string()), lower=True)
        .hashes.shingles(width)
        .distinct()
    )
    actual = [set(row.tolist()) for row in hashed]
    expected = [make_shingles(text, width) for text in texts]
    assert hashed.sizes.tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes.values.tolist())) == 100


def test_fast_isin_is_exact():
    values = np.arange(200_000, dtype=np.uint64)
    assert np.flatnonzero(fast_isin(values, values[::1000])).tolist() == list(
        range(0, 200_000, 1000)
    )


def test_slices_cover_all_rows_without_splitting_oversized_row():
    assert list(slices_by_weight(np.array([4, 4, 50, 0, 1]), 8)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(slices_by_weight(np.array([], int), 8)) == []
