"""Split a corpus into shards with equal row counts, stratified by source.

Rows within each source are ordered by a seeded hash and spaced evenly over (0, 1) by rank. Sorting
all rows by this fractional rank interleaves the sources, so any contiguous range, such as a shard
or a batch within one, preserves the source proportions. Both ranks use distributed prefix counts.

Null is treated as its own source, and text does not affect the assignment. Every row gets a unique
slot; rows with the same ID, including null, are interchangeable and are distributed across tasks
like any others. Empty input returns no rows.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import expand_struct, struct_of
from shelfcast.operators.joins import join_lookup, skewed_join, split_by_keys
from shelfcast.operators.running import with_rank
from shelfcast.sources.scratch import materialize

# JSON truncates timestamps to milliseconds by default, which would give distinct rows equal hashes.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def assign_shards(rows: DataFrame, n_shards: int, seed: int = 42) -> DataFrame:
    """Add `shard` and a contiguous zero-based `slot`, replacing any columns with those names.

    Shard sizes differ by at most one row. Every column is carried through the sorts, so drop the
    text column first.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = materialize(
        rows.select(
            struct_of(source=F.col("source")).alias("group"),
            F.xxhash64(F.lit("shard"), F.lit(seed), "doc_id").alias("shuffle"),
            F.monotonically_increasing_id().alias("serial"),
            F.struct("*").alias("row"),
        )
    )
    source_counts = materialize(keyed.groupBy("group").count())
    ranked = with_rank(keyed, ["shuffle", "serial"], "rank", by=["group"])
    fraction = (F.col("rank") - 0.5) / F.col("count")
    with_counts = join_lookup(ranked, source_counts, "group", spread="serial")
    with_fraction = materialize(
        with_counts.select("row", "shuffle", "serial", fraction.alias("fraction"))
    )
    interleaved = with_rank(with_fraction, ["fraction", "shuffle", "serial"], "rank")

    position = F.col("rank") - 1
    total = F.lit(max(keyed.count(), 1))
    shard = F.call_function("div", position * n_shards, total)
    shard_start = F.call_function("div", shard * total + n_shards - 1, F.lit(n_shards))
    sharded_row = F.col("row").withField("shard", shard.cast("int"))
    sharded_row = sharded_row.withField("slot", position - shard_start)
    return interleaved.select(sharded_row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 42,
    rows_per_file: int = 200_000,
) -> None:
    """Write the rows and their `slot` to a new Parquet folder, partitioned by `shard`.

    Reading a shard's files in filename order yields its rows in slot order. Each file is written
    by a separate task, so shards can be arbitrarily large. Identical rows are deduplicated before
    the join, which restores one copy per assigned slot.
    """
    row_hash = F.unhex(F.md5(F.to_json(F.struct("*"), _TIMESTAMP_FORMAT_OPTIONS)))
    # If the hash were a plain column, filtering on it would double planning time per `docs` column.
    rows = docs.select(
        expand_struct(struct_of(content=row_hash)), F.struct(docs["*"]).alias("doc")
    )
    keys = rows.select("content", "doc.doc_id", "doc.source")
    assignments = materialize(
        assign_shards(keys, n_shards, seed).select("content", "shard", "slot")
    )
    duplicate_keys = materialize(
        assignments.groupBy("content").count().filter(F.col("count") > 1)
    )
    duplicate_rows, unique_rows = split_by_keys(rows, duplicate_keys, ["content"])
    deduplicated = unique_rows.unionByName(duplicate_rows.dropDuplicates(["content"]))
    joined = skewed_join(
        assignments, deduplicated, "content", spread=F.struct("shard", "slot")
    )
    doc = (
        F.col("doc").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    sharded_docs = joined.select(doc.alias("doc")).select("doc.*")
    files_per_shard = max(1, math.ceil(assignments.count() / n_shards / rows_per_file))
    partition_id = F.col("shard") * files_per_shard + F.floor(
        F.col("slot") / rows_per_file
    ).cast("int")
    repartitioned = sharded_docs.repartitionById(
        n_shards * files_per_shard, partition_id
    )
    repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
