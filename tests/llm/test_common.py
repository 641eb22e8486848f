import time

from layerflow.llm.common import saved


def test_a_saved_table_leaves_no_shuffled_data(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = blocks.getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffled()
    table = saved(spark.range(1000).repartition(7, "id"), "numbers")
    for _ in range(50):
        left = shuffled() - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert table.count() == 1000
