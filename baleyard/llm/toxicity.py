"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

Static word lists miss corpus-specific abuse, so an additional lexicon is mined from the labels. To avoid
target leakage, the sample is split into folds and each text's features are computed with a lexicon mined
from the other folds. Calibration likewise uses only out-of-fold margins.

Texts stay on the executors. Only the sample's features and candidate term counts are collected.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baleyard.llm.boosting import BoostedTrees
from baleyard.llm.calibration import Isotonic
from baleyard.llm.runtime import prepare, select_texts
from baleyard.llm.toxicity_features import (
    build_feature_matrix,
    tokenize_lowercase,
    terms,
)
from baleyard.llm.training import (
    N_FOLDS,
    assign_folds,
    sample_labelled_docs,
    score_column,
)
from baleyard.llm.words import Lists, TokenizedTexts, fast_isin, chunk_batches
from baleyard.workspace import scratch_scope

TOXICITY_THRESHOLD = 0.7

_MAX_CANDIDATES = 20_000
_MAX_CANDIDATE_HITS = 2_000_000
_MAX_TERMS = 500

# Minimum ratio of a candidate term's frequency in toxic texts to its frequency in clean texts.
_MIN_LIFT = 4

# Minimum gain to add a term to the lexicon: toxic texts newly covered minus twice the clean texts matched.
_MIN_GAIN = 1.4
_CLEAN_PENALTY = 2
_PASSAGE_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: np.ndarray
    trees: BoostedTrees
    calibration: Isotonic

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
    ) -> "ToxicityModel":
        """Train on at most ``max_rows`` full documents, using the ``toxic`` column of ``labels``.

        Null labels are ignored, and an ID with conflicting labels is treated as toxic. With only one
        class, every text scores near that class; with no labels, every text scores 0.5.
        """
        with scratch_scope(docs.sparkSession):
            sample = sample_labelled_docs(
                docs, labels, F.col("toxic").cast("boolean"), max_rows
            )
            *fold_lexicons, lexicon = _mine_lexicons(sample)
            featurized = sample.mapInArrow(
                partial(_compute_fold_features, fold_lexicons),
                "digest long, label boolean, features array<double>",
            )
            rows = featurized.toArrow().sort_by(
                [("digest", "ascending"), ("label", "ascending")]
            )
        n_features = build_feature_matrix(pa.array([""]), lexicon).shape[1]
        features = (
            rows["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_features)
        )
        is_toxic = rows["label"].to_numpy()
        folds = assign_folds(rows["digest"])
        margins = np.zeros(len(rows))
        for fold in range(N_FOLDS):
            holdout = folds == fold
            margins[holdout] = BoostedTrees.fit(
                features[~holdout], is_toxic[~holdout]
            ).margins(features[holdout])
        return cls(
            lexicon,
            BoostedTrees.fit(features, is_toxic),
            Isotonic.fit(margins, is_toxic),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(
            self.trees.margins(build_feature_matrix(texts, self.lexicon))
        )

    def score(self, text: Column) -> Column:
        return score_column(self.probabilities, text)

    def score_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

        Scores depend only on the full text, so identical texts score the same. Null text is treated as
        empty, with all-zero features. Null and duplicate IDs pass through. Empty input returns no rows.
        """
        return select_texts(docs).select(
            "doc_id", self.score(F.col("text")).alias("score")
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``."""
        prepare(docs.sparkSession)
        return docs.where(self.score(F.col("text")) < threshold)


def _extract_terms(words: TokenizedTexts) -> Lists:
    word_terms = np.column_stack(terms(words))
    return Lists(word_terms.ravel(), words.bounds * word_terms.shape[1]).where(
        word_terms.ravel() != 0
    )


def _count_term_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        for label in (True, False):
            texts = batch["text"].filter(
                batch["label"].to_numpy(zero_copy_only=False) == label
            )
            term_hashes, counts = np.unique(
                _extract_terms(tokenize_lowercase(texts)).distinct().values,
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "term": term_hashes.view(np.int64),
                    "n_toxic": counts * label,
                    "n_clean": counts * (not label),
                }
            )


def _select_candidate_terms(sample: DataFrame) -> np.ndarray:
    """Select the terms most overrepresented in toxic texts, capping their total number of hits."""
    n_toxic, n_clean = sample.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    term_counts = sample.mapInArrow(
        _count_term_frequencies, "term long, n_toxic long, n_clean long"
    )
    lift = F.sum("n_toxic") / (n_toxic + 1) / ((F.sum("n_clean") + 0.5) / (n_clean + 1))
    ranked = (
        term_counts.groupBy("term")
        .agg(
            F.sum("n_toxic").alias("support"),
            lift.alias("lift"),
            F.sum("n_clean").alias("n_clean"),
        )
        .where((F.col("support") > 1) & (F.col("lift") >= _MIN_LIFT))
        .orderBy(F.desc(F.col("support") * F.log("lift")), "term")
    )
    top_terms = np.array(
        ranked.selectExpr("term", "support + n_clean").take(_MAX_CANDIDATES), np.int64
    )
    term_hashes, n_texts = top_terms.reshape(-1, 2).T
    return term_hashes[np.cumsum(n_texts) <= _MAX_CANDIDATE_HITS].view(np.uint64)


def _find_candidate_hits(
    candidates: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words = tokenize_lowercase(batch["text"])
        doc_terms = _extract_terms(words)
        hits = doc_terms.where(fast_isin(doc_terms.values, candidates))
        doc_metadata = batch.select(["digest", "label"]).append_column(
            "n_words", pa.array(words.hashes.sizes)
        )
        yield doc_metadata.take(hits.owners).append_column(
            "term", pa.array(hits.values.view(np.int64))
        )


def _mine_lexicons(sample: DataFrame) -> list[np.ndarray]:
    """Return one lexicon per held-out fold, followed by one mined from the full sample."""
    occurrences = sample.mapInArrow(
        partial(_find_candidate_hits, _select_candidate_terms(sample)),
        "digest long, label boolean, n_words long, term long",
    )
    hits = occurrences.groupBy(*occurrences.columns).count().toArrow().sort_by("digest")
    return [
        _select_covering_terms(hits.filter(assign_folds(hits["digest"]) != fold))
        for fold in range(N_FOLDS + 1)
    ]


def _select_covering_terms(hits: pa.Table) -> np.ndarray:
    """Greedily select the terms with the highest marginal coverage of the toxic texts.

    One hit per passage halves a text's uncovered weight, so words that merely co-occur with abusive
    terms lose their gain once those terms are selected.
    """
    candidates, term_idx = np.unique(hits["term"].to_numpy(), return_inverse=True)
    digests, doc_idx = np.unique(hits["digest"].to_numpy(), return_inverse=True)
    n_passages = np.maximum(hits["n_words"].to_numpy() / _PASSAGE_WORDS, 1)
    is_toxic = hits["label"].to_numpy()
    coverage = 1 - 0.5 ** (hits["count"].to_numpy() / n_passages)
    costs = _CLEAN_PENALTY * np.bincount(
        term_idx, coverage * ~is_toxic, len(candidates)
    )
    term_idx = term_idx[is_toxic]
    doc_idx = doc_idx[is_toxic]
    coverage = coverage[is_toxic]
    uncovered, selected = np.ones(len(digests)), []
    for _ in range(min(_MAX_TERMS, len(candidates))):
        gains = (
            np.bincount(term_idx, coverage * uncovered[doc_idx], len(candidates))
            - costs
        )
        best = gains.argmax()
        if gains[best] < _MIN_GAIN:
            break
        selected.append(best)
        costs[best] = np.inf
        uncovered[doc_idx[term_idx == best]] *= 1 - coverage[term_idx == best]
    return candidates[selected].view(np.uint64)


def _compute_fold_features(
    lexicons: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        for fold, lexicon in enumerate(lexicons):
            if len(rows := batch.filter(assign_folds(batch["digest"]) == fold)):
                features = pa.array(list(build_feature_matrix(rows["text"], lexicon)))
                yield rows.select(["digest", "label"]).append_column(
                    "features", features
                )
