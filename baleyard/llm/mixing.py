"""Resample a corpus to target domain weights using soft domain assignments.

1. A naive Bayes classifier, fitted on a labelled table, gives each document a posterior over the domains.
2. A document of ``t`` tokens with posterior ``p``, sampled at rate ``r``, is expected to contribute
   ``r * t * p[d]`` tokens to domain ``d``. Projected gradient descent finds the nonnegative rates that
   minimize the squared differences between these totals and their targets.
3. Each document's rate is stochastically rounded to get its number of copies.

Everything is a native Spark expression. Each descent step is one aggregation over narrow rows that
returns one value per domain. Nothing is grouped by domain, so a large domain does not cause skew.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baleyard.llm.runtime import (
    quoted,
    prefilter_docs,
    stored,
    stores_result,
    select_texts,
    unique_column_name,
)
from baleyard.llm.training import sample_labelled_docs

# Together these limits cap the broadcast model weights at 32 MiB.
_N_FEATURES = 2**16
_MAX_DOMAINS = 64

_SMOOTHING = 0.05
_STEPS_PER_TABLE = 8
_DOC_KEY = ["doc_id", "text_hash"]


def _explode_words(text: Column) -> Column:
    """Split on whitespace into one row per token. Tokens may be empty, and there is always at least one."""
    return F.posexplode(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " ")).alias(
        "word_no", "word"
    )


def _feature_index() -> Column:
    return F.when(F.col("word") != "", F.hash("word").bitwiseAND(_N_FEATURES - 1))


@dataclass(frozen=True)
class DomainModel:
    """Multinomial naive Bayes over hashed words. ``weights`` has a log-likelihood per feature and domain."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    weights: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = 10_000
    ) -> "DomainModel":
        """Train on at most ``max_rows`` documents whose ``doc_id`` has a ``domain`` in ``labels``."""
        sample = sample_labelled_docs(
            docs, labels, F.col("domain").cast("string"), max_rows
        )
        doc_counts = dict(
            sample.groupBy("label").count().orderBy("label").take(_MAX_DOMAINS + 1)
        )
        if len(doc_counts) > _MAX_DOMAINS:
            raise ValueError(f"there are more than {_MAX_DOMAINS} domains")
        words = sample.select("label", _explode_words(F.col("text")))
        features = words.select("label", _feature_index().alias("feature")).dropna()
        counts_expr = F.array(
            *(F.count_if(F.col("label") == domain) for domain in doc_counts)
        ).cast("array<long>")
        counts = stored(features.groupBy("feature").agg(counts_expr.alias("counts")))
        count_cols = [F.col("counts")[i] for i in range(len(doc_counts))]
        _, *word_totals = counts.agg(F.count("*"), *map(F.sum, count_cols)).first()
        frequencies = [
            count / (total or 1) for count, total in zip(count_cols, word_totals)
        ]
        # Smooth towards the mean across domains, because additive smoothing would favour small domains.
        weights = [
            F.log(
                (1 - _SMOOTHING) * freq
                + _SMOOTHING * sum(frequencies) / len(frequencies)
            ).alias(f"weight_{i}")
            for i, freq in enumerate(frequencies)
        ]
        return cls(
            list(doc_counts),
            [math.log(n) for n in doc_counts.values()],
            counts.select("feature", *weights),
        )

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return ``n_rows``, ``n_tokens`` and ``posteriors`` (in domain order) per distinct id and text.

        Log-likelihoods are divided by the square root of the word count. Without this scaling, nearly
        every posterior would collapse onto a single domain.
        """
        hashed_docs = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
        words = hashed_docs.select(*_DOC_KEY, _explode_words(F.col("text")))
        weighted = words.withColumn("feature", _feature_index()).join(
            F.broadcast(self.weights), "feature", "left"
        )
        n_rows = F.count_if(F.col("word_no") == 0)
        n_tokens = (F.count("feature") / n_rows).cast("long")
        scores = [
            prior
            + F.coalesce(
                F.try_divide(F.sum(f"weight_{i}"), n_rows * F.sqrt(n_tokens)),
                F.lit(0.0),
            )
            for i, prior in enumerate(self.log_priors)
        ]
        scored = weighted.groupBy(*_DOC_KEY).agg(
            n_rows.alias("n_rows"),
            n_tokens.alias("n_tokens"),
            F.array(*scores).cast("array<double>").alias("scores"),
        )
        odds = F.transform("scores", lambda score: F.exp(score - F.array_max("scores")))
        posteriors = F.transform(
            "odds",
            lambda value: value
            / F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x),
        )
        return scored.withColumn("odds", odds).select(
            *_DOC_KEY, "n_rows", "n_tokens", posteriors.alias("posteriors")
        )


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture and optimizer settings.

    ``weights`` gives each domain's relative share of the tokens; omitted domains get zero. By default,
    shares are the corpus proportions raised to the power ``temperature``. Without ``total_tokens``, the
    output is as large as ``max_rate`` allows, up to the corpus size. Gradient descent stops after
    ``max_steps``, or when no domain's total changes by more than ``tolerance`` times its available tokens.
    """

    weights: Mapping[str, float] | None = None
    temperature: float = 0.7
    total_tokens: int | None = None
    max_rate: float = 1.0
    tolerance: float = 1e-4
    max_steps: int = 200
    seed: int = 0

    def __post_init__(self):
        if self.max_rate <= 0 or min((self.weights or {}).values(), default=0) < 0:
            raise ValueError("max_rate must be positive, and no weight negative")

    def targets(self, token_counts: Mapping[str, float]) -> list[float]:
        """Return the target token count per domain, redistributing the weight of empty domains."""
        raw_weights = (
            {d: n**self.temperature for d, n in token_counts.items()}
            if self.weights is None
            else self.weights
        )
        weights = {
            domain: raw_weights.get(domain, 0)
            for domain, n in token_counts.items()
            if n > 0
        }
        if not any(weights.values()):
            return [0.0] * len(token_counts)
        shares = {
            domain: weight / sum(weights.values())
            for domain, weight in weights.items()
            if weight
        }
        max_total = min(
            sum(token_counts.values()),
            *(self.max_rate * token_counts[d] / share for d, share in shares.items()),
        )
        total = max_total if self.total_tokens is None else self.total_tokens
        return [total * shares.get(domain, 0) for domain in token_counts]


@stores_result
def mixing_rates(
    docs: DataFrame, model: DomainModel, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute each document's most likely ``domain``, ``posteriors``, sampling ``rate`` and ``n_copies``.

    Tokens are words delimited by ASCII whitespace, counted over the full text. A null or empty text has
    no tokens, and its posteriors equal the priors. Ties between domains are broken by name. Rows with
    the same id and text count as one document with ``n_rows`` times its tokens; a null id is treated
    like any other id. Infeasible targets are approximated as closely as possible. If the model has no
    domains, all rates are ``min(1, max_rate)``. Empty input produces empty output.
    """
    rates_df = _fit_rates(stored(model.memberships(docs)), model.domains, mixture)
    domains = F.lit(list(model.domains)).cast("array<string>")
    top_domain_pos = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(*_DOC_KEY, F.lit(mixture.seed)), 11) / 2**53
    )
    rate_floor = F.floor("rate")
    return rates_df.select(
        *_DOC_KEY,
        "n_rows",
        "n_tokens",
        F.get(domains, top_domain_pos - 1).alias("domain"),
        F.map_from_arrays(domains, "posteriors").alias("posteriors"),
        "rate",
        (rate_floor + (uniform_draw < F.col("rate") - rate_floor).cast("int"))
        .cast("int")
        .alias("n_copies"),
    )


def mix_documents(
    docs: DataFrame, model: DomainModel, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return ``n_copies`` copies of each row of ``docs``, as computed by ``mixing_rates``."""
    id_col, text_hash_col, n_copies_col = (
        unique_column_name(docs, name)
        for name in ("rated_id", "rated_text", "n_copies")
    )
    copy_counts = (
        mixing_rates(docs, model, mixture)
        .where(F.col("n_copies") != 1)
        .select(*_DOC_KEY, "n_copies")
    )
    text_hash = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    join_cond = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        text_hash == F.col(text_hash_col)
    )
    split = prefilter_docs(docs, copy_counts)
    joined = split.likely.join(
        copy_counts.toDF(id_col, text_hash_col, n_copies_col).hint(split.hint),
        join_cond,
        "left",
    )
    copies = F.explode(F.array_repeat(F.lit(0), F.coalesce(n_copies_col, F.lit(1))))
    return split.with_unlisted(
        joined.withColumn(n_copies_col, copies).select(*map(quoted, docs.columns))
    )


def _fit_rates(
    memberships: DataFrame, domains: Sequence[str], mixture: MixtureConfig
) -> DataFrame:
    """Add the ``rate`` that minimizes the sum over domains of ``(expected - target)**2 / available``.

    The gradient is normalized per token, so updates do not depend on document length. Its Lipschitz
    constant is then 1, and each step of size 1 decreases the objective.
    """
    rates_df = memberships.withColumn("rate", F.lit(min(1.0, float(mixture.max_rate))))
    if not domains:
        return rates_df
    posteriors = [F.col("posteriors")[i] for i in range(len(domains))]

    def sum_domain_tokens(df: DataFrame, rate: Column) -> list[float]:
        tokens = rate * F.col("n_rows") * F.col("n_tokens")
        return [
            total or 0.0
            for total in df.agg(*(F.sum(tokens * p) for p in posteriors)).first()
        ]

    available = sum_domain_tokens(memberships, F.lit(1.0))
    targets = mixture.targets(dict(zip(domains, available)))
    expected = [min(1.0, mixture.max_rate) * n for n in available]
    for step in range(1, mixture.max_steps + 1):
        # Round so that floating-point summation order does not affect the rates.
        residuals = [
            round((total - target) / n, 9) if n else 0.0
            for total, target, n in zip(expected, targets, available)
        ]
        updated_rate = F.col("rate") - sum(
            p * residual for p, residual in zip(posteriors, residuals)
        )
        rates_df = rates_df.withColumn(
            "rate",
            F.least(
                F.greatest(updated_rate, F.lit(0.0)), F.lit(float(mixture.max_rate))
            ),
        )
        if step % _STEPS_PER_TABLE == 0:
            rates_df = stored(rates_df)
        previous, expected = expected, sum_domain_tokens(rates_df, F.col("rate"))
        if all(
            abs(new - old) <= mixture.tolerance * n
            for old, new, n in zip(previous, expected, available)
        ):
            break
    return rates_df
