"""The corpus pipeline over made-up documents."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect(spark, tmp_path):
    prose = {i: "\n".join(" ".join(f"w{i}x{k * 9 + j}" for j in range(9)) for k in range(12)) for i in range(40)}
    rows = [(i, text + "\nAll rights reserved", "en", f"s{i % 8}", len(text)) for i, text in prose.items()]
    rows += [(100, prose[3], "en", "s1", 9), (101, "short", None, None, None), (102, None, None, None, None), rows[4]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert kept == {i: text + "\nAll rights reserved" * (i == 0) for i, text in prose.items()}
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} <= set(prose) and all(r.n_tokens for r in found)


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
