"""The pipeline on a small corpus: each stage keeps whole documents, and the packed ones are those that stayed."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, kept, str(tmp_path)).write.parquet(str(tmp_path / f"stage{i}"))
        kept = spark.read.parquet(str(tmp_path / f"stage{i}"))
        assert kept.columns == docs.columns
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r[0] for r in packed.select("doc_id").collect()} == {r[0] for r in kept.select("doc_id").collect()}
    assert 0 < kept.count() < docs.count()


def test_sequences_follow_the_order_of_the_files(spark, tmp_path):
    """Later files are larger, so a plain read would take them first."""
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(2048 + 300 * i))) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "mix"))
    written = spark.read.parquet(str(tmp_path / "mix"))
    assert len(written.inputFiles()) == 4
    packed = corpus_pipeline.pack(spark, written, str(tmp_path))
    heads = packed.where("start = 0").orderBy("sequence_id").select("doc_id").collect()
    assert [r.doc_id for r in heads] == list(range(12))
