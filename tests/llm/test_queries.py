"""The corpus queries and the whole pipeline over folders of tables."""

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sitelens.llm import queries

PER_DOCUMENT = [
    "quality_verdicts", "shuffled_documents", "document_languages", "document_tokens", "document_components", "document_pieces", "document_fingerprints",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["url_verdicts", "ranked_documents"])
def test_query_equals_its_sql(spark, data_dir, scale, name):
    con, folder = duckdb.connect(), f"{data_dir}/{scale}"
    for table in ("documents", "benchmark", "pages"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = con.execute(queries.reference_sql(name)).fetchall()
    assert sorted(map(tuple, getattr(queries, name)(spark, folder).collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_row_per_document(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    ids = [r[0] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()]
    assert sorted(r[0] for r in getattr(queries, name)(spark, folder).select("doc_id").collect()) == sorted(ids)


@pytest.mark.parametrize("scale, rows_per_range", [("sf0.001", 7), ("sf0.001", 4096), ("odd", 7)])
def test_edited_texts_take_the_beginning_of_the_next_document(spark, data_dir, monkeypatch, scale, rows_per_range):
    monkeypatch.setattr(queries, "ROWS_PER_RANGE", rows_per_range)
    folder = f"{data_dir}/{scale}"
    docs = sorted((r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    expected = {}
    for (i, text), (_, following) in zip(docs, docs[1:] + docs[:1]):
        cut = len(text) // 4
        expected[i] = (len(text), hashlib.sha256((text[: len(text) - cut] + following[:cut]).encode()).hexdigest())
    found = queries.document_fingerprints(spark, folder).collect()
    assert len(found) == len(docs) and {r["doc_id"]: (r["n_chars"], r["edited_sha256"]) for r in found} == expected
    by_text = dict(docs)
    assert len({(by_text[r["doc_id"]], r["fingerprint"]) for r in found}) == len(set(by_text.values()))


def test_pipeline_with_extra_columns_and_without_documents(spark, data_dir, scratch):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").withColumns({c: F.lit("clash") for c in ("score", "first", "a.b")})
    docs.write.parquet(f"{scratch}/some/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{scratch}/some")
    sizes = [r["n"] for r in packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    assert sizes and all(n & (n - 1) == 0 and n <= 2048 for n in sizes)
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
