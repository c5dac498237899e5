import time

from pricegrid.sources.staging import free_exchanges, stage


def test_exchanges_of_finished_tables_leave_the_disk(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    free_exchanges(spark)
    time.sleep(1)
    before = blocks.getAllFiles().size()
    table = stage(spark.range(1000).repartition(50, "id"))
    free_exchanges(spark)
    end = time.time() + 30
    while blocks.getAllFiles().size() > before and time.time() < end:
        time.sleep(0.2)
    assert blocks.getAllFiles().size() <= before and table.count() == 1000
