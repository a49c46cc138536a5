import random
from itertools import combinations

import pytest
import xxhash

from shelfcast.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    sort_rows,
    check_passthrough_and_collect,
    generate_prose,
)
from tests.rows import make_df, collect_sorted


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_simhash(text: str | None) -> int:
    lowercased = "".join(c.lower() if c.isascii() else c for c in text or "")
    tokens = WORD_PATTERN.findall(lowercased)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    digests = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(digest >> bit & 1 for digest in digests) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(digests))
    )


def find_connected_components(nodes, edges) -> dict:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def cluster_by_brute_force(fingerprints, radius: int) -> dict:
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    )
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_produce_same_components_as_brute_force(cluster, radius):
    rng, fingerprints = random.Random(radius), set()
    for fingerprint in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        for _ in range(6):
            fingerprints.add(to_signed_int64(fingerprint))
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
    edges = collect_sorted(
        find_near_duplicate_edges(
            make_df(cluster, "fingerprint bigint", zip(fingerprints)), radius
        )
    )
    assert all(hamming_distance(*edge) <= radius for edge in edges)
    assert find_connected_components(fingerprints, edges) == cluster_by_brute_force(
        fingerprints, radius
    )


def generate_near_duplicate_chain(seed: int, n_texts: int) -> list[str]:
    """Generate texts that each differ from the previous one by a single replaced word."""
    tokens = generate_prose(seed, 600).split()
    return [
        " ".join(["new"] * n_replaced + tokens[n_replaced:])
        for n_replaced in range(n_texts)
    ]


TEXTS = [
    *EDGE_CASE_TEXTS,
    "ONE",
    "two words",
    *generate_near_duplicate_chain(1, 12),
    *generate_near_duplicate_chain(2, 12),
    generate_prose(3, 20_000),
]
TEXTS += [generate_prose(4, 80)] * 300 + [generate_prose(n, 80) for n in range(5, 25)]
ROWS = [*enumerate(TEXTS), (3, "one"), (3, "One"), (None, "one")]
ROWS += [(None, "a text without id")] * 2


@pytest.fixture(scope="module")
def expected():
    fingerprints = {text: compute_reference_simhash(text) for _, text in ROWS}
    groups = cluster_by_brute_force(set(fingerprints.values()), 3)
    min_id_by_group = {}
    for doc_id, text in sort_rows(row for row in ROWS if row[0] is not None):
        min_id_by_group.setdefault(groups[fingerprints[text]], doc_id)
    assert max(map(len, groups.values())) > 3
    return sort_rows(
        (n, fingerprints[text], min_id_by_group.get(groups[fingerprints[text]]))
        for n, text in ROWS
    )


def test_groups_match_brute_force(cluster, expected):
    assert collect_sorted(group_near_duplicates(documents(cluster, ROWS))) == expected


def test_deduplication_keeps_exactly_one_row_per_group(spark, expected):
    docs = documents(spark, ROWS)
    deduplicated_rows = check_passthrough_and_collect(drop_near_duplicates(docs), docs)
    assert [row[:1] for row in deduplicated_rows] == sort_rows(
        {row[2:] for row in expected}
    )


def test_handles_empty_input(no_documents):
    assert group_near_duplicates(no_documents).isEmpty()
