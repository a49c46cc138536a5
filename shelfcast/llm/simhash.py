"""Near-duplicate detection with 64-bit SimHash fingerprints and a meet-in-the-middle join.

Two fingerprints within the Hamming radius share a variant at most half the radius from each.
Every distinct fingerprint is exploded into that Hamming ball, and the variant is the join key. For
an odd radius, one side must flip one extra bit. One of the two fingerprints has more than half of
the differing bits set, so the extra variants only need to clear bits.

All fingerprints that generate a variant are within the radius of any fingerprint whose ball
contains it. Linking them to the smallest such fingerprint gives the same connected components as
linking all pairs. Fingerprints are deduplicated first, so there are no hot keys: at radius 3, at
most 2,081 fingerprints generate the same variant.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.text import pack_documents, row_key, unpack_documents
from shelfcast.operators.joins import join_lookup, join_sparse
from shelfcast.sources.scratch import materialize

HASH_SEED = 42
MAX_RADIUS = 4

_BITS = 64
_FINGERPRINTS_PER_TASK = 20_000


def simhash(data: bytes, shingle_words: int) -> int:
    """Return the SimHash fingerprint of UTF-8 text as a signed long.

    A bit is set if it is set in more than half of the shingle hashes. Only ASCII letters are
    lowercased. Text shorter than `shingle_words` is a single shingle; text with no words returns 0.
    """
    tokens = data.lower().split()
    if not tokens:
        return 0
    shifted = (
        islice(tokens, offset, None)
        for offset in range(min(shingle_words, len(tokens)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    digests = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(digests.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(digests) // 2).tobytes(), "little", signed=True
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute `simhash` for a text column, treating null as an empty string."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            fingerprints = [
                simhash(data or b"", shingle_words) for data in texts.to_pylist()
            ]
            yield pa.array(fingerprints, pa.int64())

    return simhash_udf(text.cast("binary"))


def find_near_duplicate_edges(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Return edges (`a`, `b`) between fingerprints within Hamming distance `radius`.

    Not every such pair is listed, but every such pair ends up in the same connected component.
    `fingerprints` must be materialized and contain distinct `fingerprint` values.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}")
    fingerprint_col = F.col("fingerprint")
    flip_mask = F.col("flips")
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, fingerprints.count() // _FINGERPRINTS_PER_TASK)
    repartitioned = fingerprints.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )

    def explode_masks(max_distance: int) -> DataFrame:
        return repartitioned.select(
            fingerprint_col, F.explode(_hamming_masks(max_distance)).alias("flips")
        )

    half_radius = radius // 2
    variant = fingerprint_col.bitwiseXOR(flip_mask).alias("variant")
    min_by_variant = (
        explode_masks(half_radius)
        .groupBy(variant)
        .agg(F.min(fingerprint_col).alias("b"))
    )
    is_needed = (F.bit_count(flip_mask) <= half_radius) | (
        fingerprint_col.bitwiseAND(flip_mask) == flip_mask
    )
    probes = (
        explode_masks(radius - half_radius)
        .filter(is_needed)
        .select(variant, fingerprint_col.alias("a"))
    )
    pairs = probes.join(min_by_variant.hint("merge"), "variant").select("a", "b")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return pairs.distinct().filter(distance.between(1, radius))


def _hamming_masks(max_distance: int) -> Column:
    """Return a constant array of all longs with at most `max_distance` bits set."""
    bit_positions = (
        bits
        for size in range(max_distance + 1)
        for bits in combinations(range(_BITS), size)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    ).view(np.int64)
    return F.split(F.lit(",".join(map(str, masks))), ",").cast("array<long>")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the group's lowest id) for each input row.

    Null and empty texts have fingerprint 0 and are grouped like any other. Null ids are assigned to
    a group, but `component_id` is null only if all ids in the group are null. Duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    members = _assign_components(docs, shingle_words, radius)
    return members.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns.

    The row with the lowest id is kept. Ties are broken by a content hash.
    """
    members = materialize(_assign_components(docs, shingle_words, radius))
    has_min_id = F.col("key.doc_id").eqNullSafe(F.col("component_id"))
    candidates = members.filter(has_min_id)
    candidate_counts = candidates.groupBy("root").agg(
        F.min("key").alias("key"), F.count("*").alias("n_rows")
    )
    tied_groups = materialize(candidate_counts.filter(F.col("n_rows") > 1))
    excluded = members.filter(~has_min_id).unionByName(
        candidates.join(tied_groups, "root", "left_semi")
    )
    excluded_keys = materialize(excluded.select("key").distinct())
    untied_docs = join_sparse(pack_documents(docs), excluded_keys, "key", "left_anti")
    tie_winners = (
        join_sparse(pack_documents(docs), tied_groups.select("key"), "key", "inner")
        .groupBy("key")
        .agg(F.min_by("doc", F.xxhash64(F.to_json("doc"))).alias("doc"))
    )
    return unpack_documents(untied_docs.unionByName(tie_winners))


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    hashed_docs = materialize(docs.select(row_key(), fingerprint_col))
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("key.doc_id").alias("first_id"))
    )
    roots = connected_components(find_near_duplicate_edges(fingerprints, radius)).toDF(
        "fingerprint", "root"
    )
    with_roots = materialize(fingerprints.join(roots, "fingerprint"))
    component_ids = materialize(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    labeled = join_lookup(
        with_roots.drop("first_id"), component_ids, "root", spread="fingerprint"
    )
    components = fingerprints.join(labeled, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("root", "fingerprint").alias("root"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
    return join_lookup(
        hashed_docs, materialize(components), "fingerprint", spread="key"
    )
