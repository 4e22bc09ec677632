from pyspark.sql.functions import col

from layerloom.sources.replay import TableReplay


def test_splits_rows_into_batches_without_sorting(spark, tmp_path):
    replay = TableReplay(spark.range(0, 30, 1, 2), col("id") % 3, str(tmp_path))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    for batch_id in range(3):
        replay.deliver(batch_id)
        delivered_rows = spark.read.parquet(f"{tmp_path}/delivered/*").collect()
        assert sorted(row.id for row in delivered_rows) == [
            i for i in range(30) if i % 3 <= batch_id
        ]
