"""The corpus pipeline keeps its promises from stage to stage."""

import corpus_pipeline
from sonara.llm import ngram_join, privacy, quality_rules


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).cache()
        seen[name] = (before, docs)
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == columns
    before, after = seen["quality rules"]
    kept = {r[0] for r in quality_rules.apply_quality_rules(before).where("kept").select("doc_id").collect()}
    assert {r[0] for r in after.select("doc_id").collect()} == kept
    _, after = seen["n-gram Jaccard join"]
    assert ngram_join.ngram_jaccard_join(after).where("doc_id <> component_id").count() == 0
    before, after = seen["personal data"]
    assert before.count() == after.count()
    assert privacy.span_digests(after).where("n_email + n_ip + n_card + n_phone > 0").count() == 0
    _, tokens = seen["byte-level BPE"]
    assert tokens.count() == seen["mixing"][1].count()


def test_run(spark, data_root):
    result = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert result.count() > 50 and result.where("n_tokens < 1").count() == 0
