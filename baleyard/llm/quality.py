"""Score quality with a support vector machine on naive Bayes features (Wang and Manning, 2012).

A text is represented as a set of hashed n-grams from two families: words, and word shapes, which capture
layout and repetition in any language. Each indicator feature is scaled by its log-count ratio between
high-quality and low-quality texts. A linear model with hinge loss is then fitted by dual coordinate
descent (Hsieh et al., 2008), and its held-out margins are calibrated to probabilities.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baleyard.llm.calibration import Logistic
from baleyard.llm.runtime import stored, select_texts
from baleyard.llm.training import (
    N_FOLDS,
    assign_folds,
    sample_labelled_docs,
    score_column,
)
from baleyard.llm.words import (
    Lists,
    TokenizedTexts,
    sizes_to_offsets,
    splitmix64,
    chunk_texts,
    run_starts,
)
from baleyard.workspace import scratch_scope

# Word n-grams hash to the first half of the feature space, and shape n-grams to the second half.
_FAMILY_BITS = 19
_FEATURE_BITS = _FAMILY_BITS + 1
_WORD_ORDERS = (1, 2)
_SHAPE_ORDERS = (1, 2, 3)

# Map lowercase and non-ASCII bytes to "a", uppercase to "A" and digits to "0". Other ASCII is unchanged.
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint64)
_SHAPE_OF_BYTE[ord("a") : ord("z") + 1] = _SHAPE_OF_BYTE[128:] = ord("a")
_SHAPE_OF_BYTE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")

_MAX_EPOCHS = 30
_TOLERANCE = 0.05


def _compute_word_shapes(words: TokenizedTexts) -> Lists:
    """Hash the classes of each word's first, second and last byte, and whether it repeats the previous word."""
    shapes = (~run_starts(words.hashes.values, words.hashes.owners)).astype(np.uint64)
    for positions in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes << np.uint64(8) | _SHAPE_OF_BYTE[words.bytes[positions]]
    return words.per_word(splitmix64(shapes))


def extract_feature_indices(texts: pa.Array) -> Lists:
    """Return the distinct feature indices of each text, in ascending order."""
    words, keys = TokenizedTexts(texts), []
    for family, (tokens, orders) in enumerate(
        [(words.hashes, _WORD_ORDERS), (_compute_word_shapes(words), _SHAPE_ORDERS)]
    ):
        for ngrams in map(tokens.windows, orders):
            buckets = (ngrams.values >> np.uint64(64 - _FAMILY_BITS)).view(np.int64)
            keys.append(
                ngrams.owners << _FEATURE_BITS | family << _FAMILY_BITS | buckets
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_starts(keys)]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return Lists((keys & (2**_FEATURE_BITS - 1)).astype(np.int32), offsets)


def _normalize_by_family(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a text's feature ``values``, each divided by the square root of its family's feature count."""
    normalized = values[indices]
    n_word_features = int(indices.searchsorted(2**_FAMILY_BITS))
    normalized[:n_word_features] /= max(n_word_features, 1) ** 0.5
    normalized[n_word_features:] /= max(len(indices) - n_word_features, 1) ** 0.5
    return normalized


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return each feature's positive-to-negative log-count ratio, or zero if it is in fewer than two texts."""
    counts = np.zeros((2, 2**_FEATURE_BITS))
    for row, label in zip(rows, labels):
        counts[int(label), row] += 1
    ratios = np.zeros(counts.shape[1])
    in_vocab = counts.sum(axis=0) > 1
    neg_counts, pos_counts = counts[:, in_vocab] + 1
    ratios[in_vocab] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


@dataclass(frozen=True)
class SupportVectors:
    """A linear model whose ``weights`` already include the log-count ratios."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, rows: list[np.ndarray], labels: np.ndarray, cost: float
    ) -> "SupportVectors":
        """Minimize half the squared norm plus ``cost`` times the hinge loss by dual coordinate descent."""
        ratios = log_count_ratios(rows, labels)
        signs = np.where(labels, 1.0, -1.0)
        weights = np.zeros(len(ratios))
        bias = 0.0
        duals = np.zeros(len(rows))
        rng = np.random.default_rng(0)
        active = np.arange(len(rows))
        for _ in range(_MAX_EPOCHS):
            max_gradient = 0.0
            for i in rng.permutation(active).tolist():
                row = rows[i]
                scaled = _normalize_by_family(rows[i], ratios)
                gradient = signs[i] * (weights[row] @ scaled + bias) - 1
                dual = min(max(duals[i] - gradient / (scaled @ scaled + 1), 0.0), cost)
                if step := (dual - duals[i]) * signs[i]:
                    weights[row] += step * scaled
                    bias, duals[i], max_gradient = (
                        bias + step,
                        dual,
                        max(max_gradient, abs(gradient)),
                    )
            if max_gradient < _TOLERANCE and len(active) == len(rows):
                break
            # Shrink the active set to the support vectors until they converge, then recheck all rows.
            active = (
                np.arange(len(rows))
                if max_gradient < _TOLERANCE
                else np.flatnonzero(duals)
            )
        return cls((weights * ratios).astype(np.float32), bias)

    def margins(self, rows: Iterable[np.ndarray]) -> np.ndarray:
        return self.bias + np.array(
            [_normalize_by_family(row, self.weights).sum(dtype=float) for row in rows]
        )


@dataclass(frozen=True)
class QualityModel:
    classifier: SupportVectors
    calibration: Logistic

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 10_000,
        max_indicators: int = 16_000_000,
        cost: float = 1.0,
    ) -> "QualityModel":
        """Train on the full text of documents that have a ``quality`` of 1 or 0 in ``labels``.

        The sample is capped at ``max_rows`` texts and at ``max_indicators`` feature indices in total,
        which are collected to the driver at four bytes each. Null labels are ignored, and an id with both
        labels counts as positive. With only one class, every text scores close to that class; with no
        labels, every text scores 0.5.
        """
        with scratch_scope(docs.sparkSession):
            sample = sample_labelled_docs(
                docs, labels, F.col("quality").cast("boolean"), max_rows
            )
            table = _collect_feature_indices(sample, max_indicators)
        feature_rows = [row.values.to_numpy() for row in table["features"]]
        order = np.lexsort([table["label"].to_numpy(), table["digest"].to_numpy()])
        is_positive = table["label"].to_numpy()[order]
        folds = assign_folds(table["digest"])[order]

        def get_rows(selection: np.ndarray | slice) -> list[np.ndarray]:
            return [feature_rows[i] for i in order[selection]]

        margins = np.zeros(len(order))
        for fold in range(N_FOLDS):
            held_out = folds == fold
            margins[held_out] = SupportVectors.fit(
                get_rows(~held_out), is_positive[~held_out], cost
            ).margins(get_rows(held_out))
        return cls(
            SupportVectors.fit(get_rows(slice(None)), is_positive, cost),
            Logistic.fit(margins, is_positive),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(self.classifier.margins(extract_feature_indices(texts)))

    def score(self, text: Column) -> Column:
        return score_column(self.probabilities, text)

    def score_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its text is high quality.

        The score depends only on the full text, so identical texts get identical scores. A null or empty
        text has no features and is scored from the bias alone. Null and duplicate ids are preserved.
        Empty input produces empty output.
        """
        return select_texts(docs).select(
            "doc_id", self.score(F.col("text")).alias("score")
        )


def _collect_feature_indices(sample: DataFrame, max_indicators: int) -> pa.Table:
    """Collect ``features`` for as many rows as fit in ``max_indicators``, chosen in pseudorandom digest order."""

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for chunk in chunk_texts(texts)
                for row in extract_feature_indices(chunk)
            ],
            pa.list_(pa.int32()),
        )

    features_df = stored(
        sample.select(
            "digest",
            "label",
            F.arrow_udf(extract_features, "array<int>")("text").alias("features"),
        )
    )
    sizes = (
        features_df.select("digest", F.size("features").alias("size"))
        .toArrow()
        .sort_by("digest")
    )
    excess_digests = sizes["digest"].to_numpy()[
        sizes_to_offsets(sizes["size"].to_numpy())[1:] > max_indicators
    ]
    return (
        features_df.where(F.col("digest") < int(excess_digests[0]))
        if len(excess_digests)
        else features_df
    ).toArrow()
