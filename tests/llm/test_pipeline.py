import pytest

import corpus_pipeline
from baleyard.llm.runtime import read_corpus_table, stored
from tests.llm.corpus import as_multiset, make_corpus_df, edge_case_rows


def stage_results(spark, docs, data_dir):
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = stored(stage(spark, docs, data_dir))
    return results


def test_each_stage_removes_its_injected_documents_and_keeps_clean_ones(
    spark, sample_dir, corpus_sql
):
    labelled_rows = corpus_sql.sql(
        "SELECT doc_id, text, toxic FROM documents JOIN labels USING (doc_id) WHERE quality = 1"
    ).fetchall()
    long_texts = sorted(
        {
            text
            for _, text, toxic in labelled_rows
            if not toxic and 1500 < len(text) < 2500
        }
    )
    [(benchmark_text,)] = corpus_sql.sql("SELECT max(text) FROM benchmark").fetchall()
    # The insults and duplicates are synthetic test data.
    injected_texts = {
        "toxicity": long_texts[0] + " idiot moron loser scum" * 2,
        "near_duplicates": long_texts[1] + " one more",
        "decontamination": " ".join(reversed(long_texts[2].split()))
        + " "
        + benchmark_text,
    }
    docs = read_corpus_table(spark, sample_dir, "documents")
    injected_df = make_corpus_df(
        spark, list(enumerate(injected_texts.values(), 10**6)), extra=[]
    )
    results = stage_results(
        spark, docs.unionByName(injected_df, allowMissingColumns=True), sample_dir
    )
    assert [result.columns for result in results.values()] == [docs.columns] * 5 + [
        [*docs.columns, "shard", "slot"]
    ]

    ids = [{row.doc_id for row in result.collect()} for result in results.values()]
    assert all(10**6 + n in ids[n] - ids[n + 1] for n in range(3))
    assert ids[0] > ids[1] > ids[2] > ids[3] > ids[4] == ids[5]
    assert {doc_id for doc_id, _, toxic in labelled_rows if not toxic} <= ids[1]
    assert len(ids[3]) > 0.75 * len(ids[1])


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    docs = make_corpus_df(spark, rows).selectExpr("*", "CAST(NULL AS string) AS lang")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, schema in {
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }.items():
        spark.createDataFrame([(None, None)][: len(rows)], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    near_duplicate_ids = {9005, 9010}
    assert result.columns == docs.columns
    assert as_multiset(result.select("doc_id", "text").collect()) == as_multiset(
        {row for row in rows if row[0] not in near_duplicate_ids}
    )
