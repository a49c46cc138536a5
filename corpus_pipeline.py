"""Pipeline that converts raw documents into token ids for a training mixture.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last preserve the input columns. See each stage's operator for how it handles nulls,
empty texts and duplicate rows. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import queries
from shelfcast.llm.corpus import limit_python_batches, read_documents, read_labels
from shelfcast.llm.mixing import compute_document_sizes, mix
from shelfcast.llm.quality import filter_quality
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.sources.scratch import create_scratch_folder, scratch_scope
from shelfcast.sources.sinks import write_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts."""
    return filter_quality(docs, read_labels(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates, keeping the lowest id in each group."""
    limit_python_batches(spark)
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders. No rows are dropped, and clean rows are unchanged."""
    return queries.get_secret_ledger(spark).redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its exact budget."""
    return mix(docs, queries.build_mixture_plan(compute_document_sizes(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text."""
    limit_python_batches(spark)
    return queries.encode_and_decode(spark, docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to the shared scratch folder."""
    docs = read_documents(spark, sf_dir)
    output_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_parquet(stage(spark, docs, sf_dir), output_dir / name)
    return docs
