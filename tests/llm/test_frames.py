from pyspark.sql import functions as F

from stockflow.llm.frames import settle
from stockflow.session import session_settings
from tests.support import DISTRIBUTED_SETTINGS

SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


def test_skewed_join_key_is_split_across_tasks_in_default_session(spark):
    session = spark.newSession()
    bucket = (
        F.when(F.col("id") % 50 == 0, F.col("id") % 1000).otherwise(0).alias("bucket")
    )
    skewed_df = session.range(0, 200_000, 1, 8).select(bucket, "id")
    buckets_df = session.range(1000).toDF("bucket")
    with session_settings(session, DISTRIBUTED_SETTINGS | SMALL_PARTITION_SETTINGS):
        joined_df = skewed_df.join(buckets_df, "bucket").withColumn(
            "task", F.spark_partition_id()
        )
        per_task_df = settle(joined_df.groupBy("bucket", "task").agg(F.max("id")))
    assert per_task_df.where("bucket = 0").count() > 1
