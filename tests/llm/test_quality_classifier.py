import os

from layerflow.llm.quality_classifier import fit, score
from layerflow.llm.queries import text_quality


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = text_quality(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert len(rows) > 500
    assert (rows["predicted"] == rows["quality"]).mean() > 0.96
    assert rows["score"].between(0, 1).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (1, None), (2, ""), (2, ""), (3, "word " * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0), (3, 1)], "doc_id long, quality int")
    assert fit(docs, labels) is None
    assert [r["score"] for r in score(docs, None).collect()] == [0.5] * 5


def test_learns_from_few_rows(spark):
    rows = [(i, ("fine words of good prose " if i % 2 else "$$$ buy now %%% ") * (1 + i % 5)) for i in range(200)]
    docs = spark.createDataFrame([*rows, (500, None)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality").where("doc_id < 150")
    found = {r["doc_id"]: r["score"] for r in score(docs, fit(docs, labels)).collect()}
    assert len(found) == 201 and all((found[i] > 0.5) == i % 2 for i in range(150, 200))
