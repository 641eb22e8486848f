import os

from pyspark.sql import functions as F

import corpus_pipeline
from layerflow.llm.common import saved


def test_stages_take_effect_one_after_another(spark):
    """Copies and near copies, with a credential made up for the test, of documents that the quality rules accept."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stages = dict(corpus_pipeline.STAGES)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    good = saved(stages["quality rules"](spark, documents, folder), "good")
    assert 0 < good.count() < documents.count()

    copies = good.withColumns({"doc_id": F.col("doc_id") + 10**9, "text": F.translate("text", "abc", "ABC")})
    longer = good.withColumns({"doc_id": F.col("doc_id") + 2 * 10**9, "text": F.concat("text", F.lit(" token: Zx81kQpW02mN"))})
    different = saved(stages["exact dedup"](spark, good.union(copies).union(longer), folder), "different")
    ids = {r["doc_id"] for r in different.select("doc_id").collect()}
    assert min(ids) >= 10**9 and {i + 10**9 for i in ids if i < 2 * 10**9} == {i for i in ids if i >= 2 * 10**9}

    apart = saved(stages["near duplicates"](spark, different, folder), "apart")
    kept = {r["doc_id"] for r in apart.select("doc_id").collect()}
    assert kept < ids and any(i < 2 * 10**9 for i in kept)

    secrets = longer.where(F.col("doc_id") == max(ids)).withColumn("source", F.lit("made-up"))
    clean = saved(stages["secret scan"](spark, apart.union(secrets), folder), "clean")
    found = clean.where(F.col("doc_id") == max(ids)).first()
    assert found["text"].endswith(" token: [secret]") and found["n_chars"] == len(found["text"])
    assert clean.columns == documents.columns and clean.count() == apart.count() + 1

    packed = stages["packing"](spark, clean, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == kept | {max(ids)}
