"""The stages in a row: what goes, what stays, and that odd rows pass through."""

import os

import corpus_pipeline
from footfall.llm.bpe import decode, vocabulary_file


def test_stages_take_effect(spark, medium_dir):
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    items = [r.text for r in spark.read.parquet(os.path.join(medium_dir, "benchmark.parquet")).collect()]
    before = {r.doc_id: r.text for r in docs.collect()}
    rows = decode(corpus_pipeline.run(spark, medium_dir), vocabulary_file()).collect()
    kept = {r.doc_id for r in rows}
    assert all(r.restored and r.n_tokens > 0 for r in rows) and len(kept) == len(rows)
    assert not [r.doc_id for r in rows if any(text in r.decoded for text in items)]
    copies = {}
    for i, text in before.items():
        copies.setdefault(text, []).append(i)
    assert all(len(kept.intersection(group)) <= 1 for group in copies.values())
    assert len(kept) > 0.6 * len(copies)


def test_texts_without_evidence_stay(spark, tmp_path):
    # made-up texts: "grumble" stands for an insult
    rows = [(k, f"grumble {k}" if k % 3 else f"friendly {k}") for k in range(300)] + [(1000, "nothing known here"), (1001, "grumble")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert kept == {*range(0, 300, 3), 1000}


def test_odd_tables_pass(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd_dir)
        assert out.columns == docs.columns and 0 < out.count() <= docs.count()
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
    assert corpus_pipeline.tokenize(spark, docs, odd_dir).filter("restored").count() == docs.count()
