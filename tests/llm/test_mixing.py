from collections import Counter

import pytest

from shelfcast.llm import mixing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    check_passthrough_and_collect,
    generate_prose,
)
from tests.rows import make_df, collect_sorted

SOURCES = ["big"] * 12 + ["Z", "a", "a", "é", "😀", "Ａ", "", None, None]
ROWS = [
    (n, generate_prose(n, 5 + n % 40), "en", SOURCES[n % len(SOURCES)])
    for n in range(420)
]
ROWS += [(n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS, 500)]
ROWS += [
    (600, "", "en", "void"),
    (601, generate_prose(1, 30_000), "en", "b-one-long-text"),
]


def size(text: str | None) -> int:
    return len(WORD_PATTERN.findall(text or ""))


def compute_capped_targets(rows) -> dict:
    """Allocate the word budget by weight, cap sources at two epochs and redistribute the excess."""
    source_sizes = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += size(text)
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * source_sizes.total() - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            s: remaining_budget * weight / uncapped_weight
            for s, weight in weights.items()
            if s not in capped
        }
        newly_capped = {
            s: 2 * source_sizes[s]
            for s, target in targets.items()
            if target > 2 * source_sizes[s]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def planned(docs, seed=42):
    sizes_df = mixing.compute_document_sizes(docs)
    return sizes_df, mixing.plan_mix(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, (3, 1, 2)), 1.5, 2, seed
    )


@pytest.fixture(scope="module")
def mixture(cluster):
    docs = documents(cluster, ROWS)
    sizes_df, plan = planned(docs)
    return mixing.allocate_words(
        sizes_df, plan
    ).collect(), check_passthrough_and_collect(mixing.mix(docs, plan), docs)


def test_allocation_matches_source_targets_to_nearest_word(mixture):
    allocations, _ = mixture
    targets = compute_capped_targets(ROWS)
    words_by_source = Counter()
    assert sorted((row.doc_id, row.size) for row in allocations) == [
        (r[0], size(r[1])) for r in ROWS
    ]
    for row in allocations:
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        words_by_source[row.source] += row.taken
    assert dict(words_by_source) == pytest.approx(targets, abs=0.5)
    truncated_counts = Counter(
        row.source for row in allocations if row.size and row.taken % row.size
    )
    assert set(truncated_counts.values()) == {1}


def test_mixture_word_counts_match_allocation(mixture):
    allocations, mixed_rows = mixture
    text_by_id = {doc_id: text for doc_id, text, *_ in ROWS}
    word_counts = Counter()
    for doc_id, text in mixed_rows:
        assert text_by_id[doc_id].startswith(text)
        word_counts[doc_id] += size(text)
    assert word_counts == {row.doc_id: row.taken for row in allocations if row.taken}


def test_allocation_is_independent_of_partitioning_and_row_order(spark, mixture):
    reallocated_df = mixing.allocate_words(*planned(documents(spark, ROWS[::-1])))
    assert collect_sorted(reallocated_df, "doc_id", "taken") == sorted(
        (row.doc_id, row.taken) for row in mixture[0]
    )


def test_mix_truncates_duplicates_equally_and_drops_unweighted_sources(spark):
    docs = documents(spark, [(None, "a b c d")] * 3 + [(1, "e f g", "en", "unwanted")])
    weights_df = make_df(
        spark, "source string, weight int", [("web", 1), ("absent", 5)]
    )
    plan = mixing.plan_mix(
        mixing.compute_document_sizes(docs), weights_df, volume=2, max_epochs=9
    )
    expected = [(None, "a b")] * 3 + [(None, "a b c d")] * 6
    assert check_passthrough_and_collect(mixing.mix(docs, plan), docs) == expected


def test_handles_empty_input(no_documents):
    assert mixing.allocate_words(*planned(no_documents)).isEmpty()
