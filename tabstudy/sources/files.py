"""CSV sources and sinks of the study: score files with a header, files
whose names carry the target and half, and write-once outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Header CSV with a declared schema; an empty cell is missing and
    'True' / 'False' are booleans."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV without an index column, refusing to replace existing output."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def ensure_absent(spark: SparkSession, path: str) -> None:
    """Stop before any work when the output already exists."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target):
        raise FileExistsError(f"output already exists: {path}")


def read_named_csvs(spark: SparkSession, pattern: str, schema: StructType, index_col: str | None = None) -> DataFrame:
    """Read many CSV files whose names are ``{target}_{half}.csv``; the target
    and half come from the file name (``_metadata.file_name``), and an index
    column, when given, is left out."""
    df = read_csv(spark, pattern, schema).select("*", F.col("_metadata.file_name").alias("_file"))
    out = df.withColumn("target", F.regexp_extract("_file", r"^(.*)_(\d)\.csv$", 1)).withColumn(
        "half", F.regexp_extract("_file", r"^(.*)_(\d)\.csv$", 2).cast("int")).drop("_file")
    return out.drop(index_col) if index_col else out
