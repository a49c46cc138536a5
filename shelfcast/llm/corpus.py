"""Readers for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """`documents.parquet`: `doc_id`, `text`, `lang`, `source` and `n_chars`.

    A corpus in one small file can't be split for reading, so its rows are dealt to all cores.
    """
    limit_python_batches(spark)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    if len(docs.inputFiles()) == 1:
        is_small = docs.filter(
            F.col("_metadata.file_size") > _ROW_GROUP_BYTES
        ).isEmpty()
        if is_small:
            return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """`labels.parquet`: `doc_id`, `quality` and `toxic`, for some of the documents."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def limit_python_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    Words and token ids use many times the memory of the raw text, which Spark's default doesn't
    account for.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
