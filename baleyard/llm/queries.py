"""Reports that run the operators on the ``documents``, ``labels`` and ``benchmark`` tables in ``data_dir``.

Each report that can be expressed in SQL has a DuckDB ``.sql`` file of the same name next to this module.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baleyard.llm.decontamination import benchmark_overlaps
from baleyard.llm.jaccard_join import near_duplicate_classes
from baleyard.llm.license_rules import CORE_PHRASES
from baleyard.llm.licenses import RULES, scan_licenses
from baleyard.llm.mixing import DomainModel, mixing_rates
from baleyard.llm.quality import QualityModel
from baleyard.llm.runtime import read_corpus_table
from baleyard.llm.sharding import Shards, row_size
from baleyard.llm.substring_dedup import remove_repeated_passages
from baleyard.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel

QUALITY_THRESHOLD = 0.3
N_SHARDS = 40


def get_report_sql(name: str) -> str:
    """Return the SQL for the named report. The query references its input tables by name."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_classes(docs, shingle_words=3, threshold=0.9)


def balanced_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_shards: int = N_SHARDS,
) -> DataFrame:
    """Reshard the document files into shards of equal byte size, and return each document's new location.

    ``text_crc32`` is computed from the new shards and is 0 for a null text. ``grown_shard`` is null
    because shard assignment depends on the sizes of all rows rather than on a row's key.
    """
    shards = Shards.of_table(spark, f"{data_dir}/documents.parquet").reshard(
        [1] * n_shards, out_dir
    )
    return shards.read().select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages found in earlier documents, and report the SHA-256 of each remaining text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def train_language_classifier(spark: SparkSession, data_dir: str) -> DomainModel:
    """Train a classifier on the labelled documents, using their languages as domains."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labelled_ids = read_corpus_table(spark, data_dir, "labels").select("doc_id")
    languages = docs.select("doc_id", F.col("lang").alias("domain"))
    return DomainModel.fit(docs, languages.join(labelled_ids, "doc_id", "left_semi"))


def language_mix_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling rates that raise the token share of low-resource languages without upsampling."""
    rates = mixing_rates(
        read_corpus_table(spark, data_dir, "documents"),
        train_language_classifier(spark, data_dir),
    )
    return rates.select(
        "doc_id", "n_tokens", "domain", "posteriors", "rate", "n_copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, with a third of the labels held out for evaluation."""
    return _score_with_holdout(
        spark, data_dir, ToxicityModel, _doc_id_bucket(3) == 1, TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with a fifth of the labels held out for evaluation."""
    return _score_with_holdout(
        spark, data_dir, QualityModel, _doc_id_bucket(5) == 0, QUALITY_THRESHOLD
    )


def _doc_id_bucket(n_buckets: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_buckets


def _score_with_holdout(
    spark: SparkSession,
    data_dir: str,
    kind: type[ToxicityModel | QualityModel],
    held_out: Column,
    threshold: float,
) -> DataFrame:
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = kind.fit(docs, labels.where(~held_out)).score_documents(docs)
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and where it explicitly mentions one of the four most common ones.

    These base matches and their labels are reported even when a more specific rule suppresses them.
    """
    core_rule_ids = [
        i for i, rule in enumerate(RULES) if (rule.label, rule.pattern) in CORE_PHRASES
    ]
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_detections = F.filter(
        "detections", lambda detection: detection.rule.isin(core_rule_ids)
    )
    return scanned.withColumn("base", base_detections).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels(F.col("base.label")).alias("base_labels"),
        format_labels(F.concat("base.label", "labels")).alias("labels"),
        "score",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document matches 13 words of a benchmark item, with at most two substitutions."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return benchmark_overlaps(docs, benchmark)
