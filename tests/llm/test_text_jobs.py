"""Every text job and the whole pipeline run over a folder of tables and return what they promise."""

import hashlib
import zlib

import corpus_pipeline
from pointgrid.llm import jobs

TEXT_JOBS = {
    jobs.toxicity_severity: ["doc_id"],
    jobs.near_copy_groups: ["doc_id", "group_id", "group_size", "kept"],
    jobs.quality_grades: ["doc_id"],
    jobs.quality_rules: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    jobs.shard_assignment: ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    jobs.token_counts: ["doc_id", "n_bytes", "n_tokens", "over_limit"],
    jobs.benchmark_contamination: ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
    jobs.document_fingerprints: ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
}


def test_jobs_return_one_row_per_document(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    ids = sorted(r.doc_id for r in spark.read.parquet(f"{source}/documents.parquet").select("doc_id").collect())
    for job, columns in TEXT_JOBS.items():
        found = job(spark, source)
        assert found.columns[: len(columns)] == columns
        assert sorted(r.doc_id for r in found.select("doc_id").collect()) == ids


def test_shards_and_items_carry_the_right_digests(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    rows = jobs.shard_assignment(spark, source).collect()
    assert all((r.size, r.text_crc32, r.law) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode()), "rows") for r in rows)
    counts = [sum(r.shard == s for r in rows) for s in range(16)]
    assert max(counts) - min(counts) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s in range(16) for i in range(counts[s])}
    clean = jobs.benchmark_contamination(spark, source).where("n_items = 0").first()
    assert clean.items_sha256 == hashlib.sha256(b"").hexdigest()


def test_other_jobs_cover_their_tables(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    parts = {r[0] or "" for r in spark.read.parquet(f"{source}/documents.parquet").select("source").distinct().collect()}
    assert jobs.filter_interactions(spark, source).count() == 600 * len(parts)
    assert jobs.embedding_codes(spark, source).count() == spark.read.parquet(f"{source}/embeddings.parquet").where("embedding is not null").count()
    assert jobs.url_verdicts(spark, source).count() == spark.read.parquet(f"{source}/pages.parquet").count()
    assert set(jobs.source_mixture(spark, source).columns) == set(spark.read.parquet(f"{source}/documents.parquet").columns)


def test_pipeline_returns_sharded_documents(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{source}/documents.parquet")
    out = corpus_pipeline.run(spark, source)
    assert out.columns == [*documents.columns, "shard", "slot"]
    texts = {r.doc_id: r.text for r in documents.collect()}
    rows = out.collect()
    assert rows and all(texts[r.doc_id] == r.text for r in rows)
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)
