"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow as pa

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = "words score shard slot seed rate count label place listed listed_id n_copies first _metadata a.b".split()


def split_words(text, lower=False, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(
        pattern, (text or "").translate(_LOWER_ASCII) if lower else text or ""
    )


def make_shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def random_text(seed, n_words, vocab_size=5000, prefix="w"):
    rng = random.Random(seed)
    return " ".join(f"{prefix}{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    """Return ``text`` with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.randrange(30)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def edge_case_rows(first_id=9000):
    """Return rows covering null, blank, short, non-ASCII and very long text, ties, duplicates and null IDs."""
    long_text = random_text(1, 120_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "Ünï çödé 日本語 🙂\0x",
        "y" * 70_000,
        "la " * 3000,
        long_text,
    ]
    rows = list(enumerate([*texts, long_text + " end"], first_id))
    return [
        *rows,
        *[(first_id + 50, random_text(2, 40))] * 2,
        (None, random_text(2, 40)),
        (None, None),
        (-(2**63), "low"),
    ]


def make_corpus_df(spark, rows, n_partitions=3, extra=CONFLICTING_COLUMNS):
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{name: pa.array([name] * len(rows), pa.string()) for name in extra},
    }
    return spark.createDataFrame(pa.table(columns)).repartition(n_partitions)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def as_multiset(rows):
    """Return the rows as a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
