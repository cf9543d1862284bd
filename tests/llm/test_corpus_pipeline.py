"""The whole pipeline on a small table and on one without rows."""

import corpus_pipeline


def test_pipeline_keeps_and_encodes_documents(spark, odd):
    rows = corpus_pipeline.run(spark, odd).collect()
    assert len(rows) > 100
    assert all(r.intact and r.n_tokens == len(r.ids) for r in rows)


def test_pipeline_takes_empty_tables(spark, small, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
