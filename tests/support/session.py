"""SparkSession setup for the tests."""

from pyspark.sql import SparkSession

from stationcast.session import build_session

SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseTransparentHugePages -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


def build_local_session() -> SparkSession:
    """Build a local SparkSession with logging disabled."""
    spark = build_session("stationcast tests", SETTINGS)
    spark.sparkContext.setLogLevel("OFF")
    return spark
