"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes the session, the previous stage's output, and the table directory, which contains the
labels and the benchmark. All but the last preserve their input columns, whatever their names. Null and
empty texts are treated as having no words, long texts are evaluated without truncation, and empty input
produces empty output. See the operators in ``baleyard.llm`` for tie-breaking and duplicate handling.
"""

from pyspark.sql import DataFrame, SparkSession

from baleyard.llm.decontamination import drop_contaminated
from baleyard.llm.jaccard_join import drop_near_duplicates
from baleyard.llm.mixing import mix_documents
from baleyard.llm.queries import N_SHARDS, train_language_classifier
from baleyard.llm.runtime import read_corpus_table, stored
from baleyard.llm.sharding import Shards
from baleyard.llm.toxicity import ToxicityModel


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the labelled documents and drop each row whose text it classifies as toxic."""
    model = ToxicityModel.fit(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return model.drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster linked by Jaccard similarity >= 0.8 on 5-word shingles.

    Rows without words or without an id are not clustered.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark. Rows that share an id are kept or dropped together."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented languages to the target mix. Duplicate rows are kept or dropped together."""
    return mix_documents(docs, train_language_classifier(spark, sf_dir))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row to one of 40 shards of equal byte size, and set its ``shard`` and ``slot``."""
    return Shards.of(docs).reshard([1] * N_SHARDS).read()


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_languages),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
