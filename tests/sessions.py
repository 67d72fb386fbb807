"""A local Spark session tuned for many tiny queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.default.parallelism": "2",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


def start_spark() -> SparkSession:
    spark = SparkSession.builder.master("local[*]").config(map=SPARK_CONF).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
