from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, generate_prose
from tests.rows import collect_sorted

SOURCES = ["hot"] * 5 + ["a", "a", "b", "", None]
ROWS = [(n, f"text {n % 7}", "en", SOURCES[n // 100]) for n in range(1000)]
ROWS += [
    (n, text, None, "a")
    for n, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 30_000)], 1000)
]
ROWS += [ROWS[0], ROWS[0], (None, "no id", "en", "b")]


@pytest.fixture(scope="module")
def placed(cluster):
    return assign_shards(documents(cluster, ROWS), 24).collect()


def test_shards_are_balanced_and_stratified_with_contiguous_slots(placed):
    rows_by_shard = defaultdict(list)
    source_counts = Counter(source for *_, source in ROWS)
    for row in placed:
        rows_by_shard[row.shard].append(row)
    assert sort_rows(row[:4] for row in placed) == sort_rows(ROWS)
    assert {row.rank for row in placed} == {"mine"}
    assert sorted(rows_by_shard) == list(range(24)) and set(
        map(len, rows_by_shard.values())
    ) == {42, 43}
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        expected_counts = {
            source: count * len(rows) / len(ROWS)
            for source, count in source_counts.items()
        }
        assert dict(Counter(row.source for row in rows)) == pytest.approx(
            expected_counts, abs=1.5
        )


def test_written_shards_contain_assigned_rows_in_slot_order(spark, placed, tmp_path):
    write_shards(
        documents(spark, ROWS[::-1]), str(tmp_path / "shards"), 24, rows_per_file=30
    )
    for shard in range(24):
        first_file, second_file = sorted(
            (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        )
        rows = (
            pq.read_table(first_file).to_pylist()
            + pq.read_table(second_file).to_pylist()
        )
        actual = [(row["slot"], row["doc_id"], row["text"]) for row in rows]
        assert actual == sorted(
            (r.slot, r.doc_id, r.text) for r in placed if r.shard == shard
        )


def test_write_shards_preserves_null_id_and_duplicate_rows(cluster, tmp_path):
    clamped_id = F.greatest("id", F.lit(1000))
    docs = cluster.range(3000).select(
        F.lit(None).cast("long").alias("doc_id"),
        F.lit("web").alias("source"),
        (clamped_id % 5).cast("string").alias("text"),
        F.timestamp_micros(clamped_id).alias("fetched"),
        F.create_map(F.lit("kind"), F.lit("page")).alias("content"),
    )
    write_shards(docs, str(tmp_path / "shards"), 4)
    written_df = cluster.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written_df, "shard", "slot") == [
        divmod(i, 750) for i in range(3000)
    ]
    assert collect_sorted(written_df, "fetched", "text") == collect_sorted(
        docs, "fetched", "text"
    )
    assert written_df.first().content == {"kind": "page"}


def test_different_seed_changes_shard_assignments(spark, placed):
    reseeded_df = assign_shards(documents(spark, ROWS), 24, seed=1)
    unchanged_assignments = set(collect_sorted(reseeded_df, "doc_id", "shard")) & {
        (row.doc_id, row.shard) for row in placed
    }
    assert len(unchanged_assignments) < 100


def test_handles_fewer_rows_than_shards(spark, no_documents):
    sharded_df = assign_shards(documents(spark, ROWS[:3]), 24)
    assert collect_sorted(sharded_df, "shard", "slot") == [(0, 0), (8, 0), (16, 0)]
    assert assign_shards(no_documents, 24).isEmpty()
