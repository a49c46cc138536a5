"""Queries that run each operator on the documents in a corpus folder with production settings."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import mixing
from shelfcast.llm.arrays import struct_of
from shelfcast.llm.bpe import BpeCodec
from shelfcast.llm.corpus import read_documents, read_labels
from shelfcast.llm.pii.candidates import CANDIDATE_DETECTORS
from shelfcast.llm.pii.detectors import DETECTORS
from shelfcast.llm.pii.examples import build_seed_annotations
from shelfcast.llm.pii.model import SpanBoostingConfig, SpanModel
from shelfcast.llm.pii.redaction import find_personal_data
from shelfcast.llm.quality import evaluate_quality
from shelfcast.llm.secret_scans import BASE_RULES, SecretLedger
from shelfcast.llm.sharding import assign_shards
from shelfcast.llm.simhash import group_near_duplicates
from shelfcast.llm.substrings import find_repeated_passages
from shelfcast.llm.toxicity import fit_toxicity
from shelfcast.sources.folders import Folder
from shelfcast.sources.scratch import create_scratch_folder, scratch_scope

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
N_SHARDS = 24
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
LEDGER_CONFIG_KEY = "spark.shelfcast.secretLedger"


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and quality verdict, using cutoffs certified per language."""
    return evaluate_quality(read_documents(spark, sf_dir), read_labels(spark, sf_dir))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mixture."""
    sizes = mixing.compute_document_sizes(read_documents(spark, sf_dir))
    allocations = mixing.allocate_words(sizes, build_mixture_plan(sizes))
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def stratified_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum for the manifest."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    manifest = read_documents(spark, sf_dir).select(
        "doc_id",
        "source",
        (F.octet_length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(manifest, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    groups = group_near_duplicates(
        read_documents(spark, sf_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted with a third of the labels held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_documents(spark, sf_dir)
    model = fit_toxicity(docs, read_labels(spark, sf_dir).filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "density",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    encoded = encode_and_decode(spark, read_documents(spark, sf_dir))
    return encoded.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "reused_bytes"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the secrets detected in each document."""
    findings = get_secret_ledger(spark).scan(read_documents(spark, sf_dir))
    return _build_span_report(findings, [rule.kind for rule in BASE_RULES])


def personal_data_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII spans in each document, sorted by kind and then by offset."""
    docs = read_documents(spark, sf_dir)
    kinds = F.lit([detector.kind for detector in (*DETECTORS, *CANDIDATE_DETECTORS)])
    ranked_spans = F.transform(
        "spans",
        lambda span: struct_of(rank=F.array_position(kinds, span["kind"]), span=span),
    )
    findings = find_personal_data(docs, fit_pii_model(docs))
    sorted_findings = findings.withColumn("spans", F.sort_array(ranked_spans)["span"])
    return _build_span_report(
        sorted_findings, [detector.kind for detector in DETECTORS]
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed spans."""
    removed_chars = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    formatted_spans = F.transform(
        "removed", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return find_repeated_passages(read_documents(spark, sf_dir)).select(
        "doc_id",
        "text",
        F.size("removed").cast("long").alias("n_removed_spans"),
        removed_chars.alias("n_removed_chars"),
        F.array_join(formatted_spans, ",").alias("removed_spans"),
    )


def get_secret_ledger(spark: SparkSession) -> SecretLedger:
    """Return the ledger at the path set by `LEDGER_CONFIG_KEY`, or an empty scratch one if unset."""
    path = spark.conf.get(LEDGER_CONFIG_KEY, None)
    return SecretLedger(Folder(spark, path) if path else create_scratch_folder(spark))


def fit_pii_model(docs: DataFrame) -> SpanModel:
    """Train a PII model on verified matches in `docs` and synthetic examples of other formats."""
    with scratch_scope():
        return SpanBoostingConfig().fit(build_seed_annotations(docs))


def build_mixture_plan(sizes: DataFrame) -> DataFrame:
    """Build the production mixture plan for the given document sizes."""
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(sizes, weights, MIX_VOLUME, MAX_EPOCHS)


def encode_and_decode(
    spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents, adding the token count and hashes of the token IDs and decoded text.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    codec = BpeCodec(spark, os.path.join(folder, TOKENIZER_FILE))
    return codec.encode(docs).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), ","), 256
            ),
            "decoded_sha256": F.sha2(codec.decode("ids"), 256),
        }
    )


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
