"""Shared classifier utilities: labelled sampling, fold assignment and a scoring UDF."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baleyard.llm.runtime import stored, select_texts
from baleyard.llm.words import chunk_texts

N_FOLDS = 4


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: Column, max_rows: int
) -> DataFrame:
    """Materialize a deterministic sample of at most ``max_rows`` documents, with ``text`` and ``label``.

    ``digest`` is a hash of the text, used to order rows and keep duplicates in the same fold.
    Null labels and labels with no matching document are ignored. If an id has several labels or texts,
    the maximum is used. Rows are deduplicated on text and label.
    """
    texts = select_texts(docs)
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), label.alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled = texts.join(F.broadcast(stored(sampled_labels)), "doc_id")
    sample = (
        labelled.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )
    # Even a small sample can be CPU-intensive, so repartition across all cores regardless of size.
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return stored(
        sample.withColumn("digest", F.xxhash64("text")).repartition(n_cores, "digest")
    )


def assign_folds(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return digests.to_numpy() % N_FOLDS


def score_column(
    predict_proba: Callable[[pa.Array], np.ndarray], text: Column
) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([np.empty(0), *map(predict_proba, chunk_texts(texts))])
        )

    return F.arrow_udf(score, "double")(text.cast("string"))
