"""All stages over small made-up documents."""

import corpus_pipeline


def test_stages(spark, tmp_path):
    body = " ".join(f"word{i * 7 % 31} other{i * 5 % 97}" for i in range(120))
    item = "which river runs past the old mill near town. the broad one runs past it."
    rows = [
        (1, body, "a"), (2, body, "b"), (3, body.upper(), "a"),
        (4, " ".join(reversed(body.split())) + " " + item, "a"),
        (5, "quite another text, password=b7db7aa4a5fcc783 inside", "b"),
        (6, None, None), (7, "plain words only here", "a"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1L as n_chars", "2 as extra")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    got = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == [*docs.columns, "mix_block"]
    assert got.keys() == {1, 5, 6, 7}
    assert got[5] == "quite another text, [SECRET] inside" and got[6] is None
