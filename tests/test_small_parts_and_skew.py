"""Many runs of one statement, and hotels that hold a large share of the lines.

All rows are made up for the tests.
"""

from __future__ import annotations

from statistics import median

from pyspark.sql import functions as F

from stmtrecon.operators.joins import join_dimension
from tests.builders import line, order


def test_a_heavy_hotel_is_spread_over_tasks(spark):
    hotel = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 5000)
    lines = spark.range(60_000).select(F.col("id").alias("line"), hotel.alias("hotel"))
    lines = lines.unionByName(spark.createDataFrame([(-1, None), (-2, 9999)], "line bigint, hotel bigint"))
    hotels = spark.range(5000).select(F.col("id").alias("hotel"), (F.col("id") * 2).alias("limit"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = join_dimension(lines, hotels, "hotel", "line", max_rows=10)
        assert joined.columns == ["hotel", "line", "limit"]
        assert joined.filter("limit = hotel * 2").select("line").distinct().count() == joined.count() == 60_000
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("task")).count().collect()]
        assert len(tasks) == 8 and max(tasks) <= 2 * median(tasks)
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
