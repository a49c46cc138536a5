import random

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm import fingerprints
from tests.llm.corpus import EDGE_CASE_TEXTS, WORD_PATTERN, documents, sort_rows
from tests.rows import make_df, collect_sorted

BASE_CELLS = fingerprints.N_HASH_TABLES * fingerprints.CELLS_PER_TABLE


def digests(text: str | None) -> set[int]:
    paragraphs = [
        line for line in (text or "").split("\n") if WORD_PATTERN.search(line)
    ]
    return {
        int.from_bytes(xxhash.xxh64_digest(p.encode(), 42), signed=True)
        for p in paragraphs
    }


def make_numbered_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def make_version_pairs() -> list[tuple]:
    rng = random.Random(1)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS[:4]]
    pairs += [
        ("a\nb\n\na\n \n", "b\na"),
        (
            make_numbered_paragraphs(range(20_000)),
            make_numbered_paragraphs(range(5000, 21_000)),
        ),
    ]
    for _ in range(200):
        old, new = (rng.sample(range(150), rng.randint(0, 120)) for _ in range(2))
        pairs.append((make_numbered_paragraphs(old), make_numbered_paragraphs(new)))
    return [
        (None, *pairs[5]),
        (0, *pairs[0]),
        *((n, *pair) for n, pair in enumerate(pairs)),
    ]


def test_compare_versions_recovers_exact_paragraph_diff(spark):
    rows = make_version_pairs()
    pairs = make_df(
        spark, "doc_id bigint, text string, new_text string", rows
    ).repartition(4)
    actual = collect_sorted(
        fingerprints.compare_versions(pairs.withColumn("added", F.lit("mine")))
    )
    expected = []
    for doc_id, old, new in (
        (doc_id, digests(old), digests(new)) for doc_id, old, new in rows
    ):
        jaccard = len(old & new) / len(old | new) if old | new else 1
        expected.append((doc_id, sorted(old - new), sorted(new - old), jaccard))
    assert [(*row[:3], pytest.approx(row[4])) for row in actual] == sort_rows(expected)
    assert {BASE_CELLS, 4 * BASE_CELLS, 256 * BASE_CELLS} <= {row[3] for row in actual}


def test_stored_fingerprints_are_compact_and_recover_small_edits_to_long_text(spark):
    texts = [
        make_numbered_paragraphs(range(5000)),
        make_numbered_paragraphs(range(2, 5001)),
        make_numbered_paragraphs(range(900, 5000)),
        None,
    ]
    docs = documents(
        spark, enumerate([*texts, make_numbered_paragraphs(reversed(range(5000)))])
    )
    fingerprint_col = fingerprints.fingerprint(fingerprints.build_sketch(F.col("text")))
    fingerprints_by_id = dict(collect_sorted(docs.select("doc_id", fingerprint_col)))
    original, edited, rewritten, empty, reordered = fingerprints_by_id.values()
    assert original == reordered and empty == "" and len(original) < 40 * BASE_CELLS

    pairs = [(0, original, edited), (1, original, rewritten)]
    pairs_df = make_df(spark, "n int, old string, new string", pairs)
    diff_col = fingerprints.diff_stored_fingerprints(F.col("old"), F.col("new"))
    (_, small_diff), (_, large_diff) = collect_sorted(pairs_df.select("n", diff_col))
    assert small_diff.decoded and not large_diff.decoded
    assert set(small_diff.removed) == digests(make_numbered_paragraphs([0, 1]))
    assert set(small_diff.added) == digests(make_numbered_paragraphs([5000]))


def test_compare_versions_handles_empty_input(no_documents):
    assert fingerprints.compare_versions(no_documents, "text", "text").isEmpty()
