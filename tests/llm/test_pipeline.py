"""The corpus pipeline over a small table."""

import corpus_pipeline


def test_stages_filter_clean_and_mix(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out, current = corpus_pipeline.run(spark, root), docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, current, root)
        assert after.columns == docs.columns and 0 < after.count() <= current.count(), name
        current = after
    assert {r.doc_id for r in out.select("doc_id").collect()} == {r.doc_id for r in current.select("doc_id").collect()}
    assert out.select("mix_position").distinct().count() == out.count()


def test_odd_and_empty_tables(spark, tmp_path):
    """Rows without ids, texts or sources, repeated rows, and columns named like those of the stages. The texts are made up."""
    good = [" ".join(f"{w}{i}" for w in "north river stone garden window paper".split() for _ in range(1)) + " " + " ".join(f"word{i}x{k}" for k in range(60)) + "." for i in range(12)]
    rows = [(i, text, "en", "a" if i % 2 else None, len(text), "x", 1, 2) for i, text in enumerate(good)]
    rows += [rows[0], (None, good[1] + " More here.", "en", "b", 1, None, None, None), (90, None, None, None, None, None, None, None), (91, "", "en", "a", 0, "x", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, words string, component_id int, mix_slot int")
    spark.createDataFrame([("q1", good[2]), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in kept} == {None, *range(12)} - {2}  # the benchmark's text and the empty ones are gone
    assert {r.words for r in kept} == {"x", None}
    docs.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
