"""Per-admission chart-item statistics maintained by Structured Streaming.

Rows arrive as parquet files (in storetime order). Exact repeated rows are
removed by streaming deduplication on the full row, then a streaming
aggregation keeps count, value count, min, sum (for the mean), max and the
latest charttime per (hadm_id, itemid). No watermark is set: late rows are
never dropped, at the price of keeping the deduplication keys in the state
store (RocksDB on a cluster). Every micro-batch's changed groups are written
to their own ``batch_id`` folder with overwrite, so a batch replayed after a
restart replaces its own output instead of adding to it; the checkpoint makes
the state exactly-once. The current result is the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabstudy.functions.exprs import nan_to_null
from tabstudy.sources.schemas import CHARTEVENTS

STAT_COLUMNS = ("hadm_id", "itemid", "subject_id", "n_rows", "n_values", "min_value", "avg_value", "max_value",
                "last_charttime")


def chart_stats_stream(events: DataFrame) -> DataFrame:
    """Streaming aggregation over a streaming DataFrame of chartevents rows."""
    distinct = events.dropDuplicates(list(CHARTEVENTS.fieldNames()))
    v = nan_to_null("valuenum")
    return distinct.groupBy("hadm_id", "itemid").agg(
        F.min("subject_id").alias("subject_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("n_values"),
        F.min(v).alias("min_value"),
        F.sum(v).alias("sum_value"),
        F.max(v).alias("max_value"),
        F.max("charttime").alias("last_charttime"),
    )


def start_chart_stats(spark: SparkSession, source_dir: str, checkpoint: str, output: str,
                      files_per_trigger: int = 1) -> StreamingQuery:
    """Start the maintenance query over parquet files arriving in ``source_dir``."""
    events = (spark.readStream.schema(CHARTEVENTS).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{output.rstrip('/')}/batch_id={batch_id}"))

    return (chart_stats_stream(events).writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).start())


def current_chart_stats(spark: SparkSession, output: str) -> DataFrame:
    """The latest state of every (hadm_id, itemid) written so far."""
    rows = spark.read.parquet(output)
    latest = Window.partitionBy("hadm_id", "itemid").orderBy(F.col("batch_id").desc())
    top = rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
    return top.select(
        "hadm_id", "itemid", "subject_id", "n_rows", "n_values", "min_value",
        F.when(F.col("n_values") > 0, F.col("sum_value") / F.col("n_values")).alias("avg_value"),
        "max_value", "last_charttime",
    )


def run_to_completion(spark: SparkSession, source_dir: str, checkpoint: str, output: str,
                      files_per_trigger: int = 1) -> DataFrame:
    """Process every file available now, stop, and return the result."""
    query = start_chart_stats(spark, source_dir, checkpoint, output, files_per_trigger)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return current_chart_stats(spark, output)
