"""Table access and schemas of the ticket data model."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORPUS_COLUMNS = [
    "id", "title", "description", "category", "source", "synthetic",
    "template_family", "generator_version", "split",
]
CORPUS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CORPUS_COLUMNS])

TICKET_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("title", T.StringType(), False),
    T.StructField("description", T.StringType()),
    T.StructField("status", T.StringType(), False),
    T.StructField("priority", T.StringType(), False),
    T.StructField("predicted_category", T.StringType()),
    T.StructField("prediction_confidence", T.DecimalType(8, 6)),
    T.StructField("model_version", T.StringType()),
    T.StructField("prediction_status", T.StringType()),
    T.StructField("prediction_created_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("updated_at", T.TimestampType(), False),
])
TICKET_COLUMNS = [f.name for f in TICKET_SCHEMA.fields]
PREDICTION_COLUMNS = [
    "predicted_category", "prediction_confidence", "model_version",
    "prediction_status", "prediction_created_at",
]

COMMAND_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("priority", T.StringType()),
])

TICKET_STATUSES = ("pendiente", "en_proceso", "resuelto")
TICKET_PRIORITIES = ("baja", "media", "alta")
DEFAULT_STATUS = "pendiente"
DEFAULT_PRIORITY = "media"
MAX_TITLE_CHARS = 255


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder by name."""
    return spark.read.parquet(table_path(data_dir, name))


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled corpus with every column as a string, in corpus order."""
    df = load_table(spark, data_dir, "ticket_corpus")
    return df.select([F.col(c).cast("string").alias(c) if c in df.columns else
                      F.lit(None).cast("string").alias(c) for c in CORPUS_COLUMNS])


def load_label_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "label_set").select("label", "ordinal")


def label_list(label_set: DataFrame, max_labels: int = 10_000) -> list[str]:
    """The ordered label set on the driver; it is a small closed list, checked here."""
    rows = label_set.select("label", "ordinal").orderBy("ordinal").limit(max_labels + 1).collect()
    if len(rows) > max_labels:
        raise ValueError(f"label set has more than {max_labels} labels")
    return [r["label"] for r in rows]


def load_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "tickets").select(TICKET_COLUMNS)


def load_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ticket_commands").select(COMMAND_SCHEMA.fieldNames())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system (any scheme)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Scan a ticket table with its twelve typed columns, confidence as a double.

    A path that does not exist yet is a new, empty table with the same schema.
    """
    if path_exists(spark, path):
        df = spark.read.parquet(path).select(TICKET_COLUMNS)
    else:
        df = spark.createDataFrame([], TICKET_SCHEMA)
    return df.withColumn("prediction_confidence", F.col("prediction_confidence").cast("double"))


def migrate_ticket_table(df: DataFrame) -> DataFrame:
    """Add any missing prediction column as typed nulls, in the current column order.

    Idempotent: a table that already has all twelve columns comes back unchanged.
    """
    types = {f.name: f.dataType for f in TICKET_SCHEMA.fields}
    return df.select([
        F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c)
        for c in TICKET_COLUMNS
    ])


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def absolute(path: str) -> str:
    return path if "://" in path or path.startswith("file:") else os.path.abspath(path)
