"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import struct_of
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its component id `root`, given edges (`a`, `b`) of type long.

    Each iteration merges every node into its lowest-hash neighbour, shrinking the graph by a
    constant factor regardless of topology. Iterations are materialized, so losing an executor
    only requires recomputing part of one iteration.
    """
    edges = _materialize_distinct_edges(edges)
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mapping = materialize(_select_roots(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = _materialize_distinct_edges(
            _relabel(_relabel(edges, "a", "b", mapping), "b", "a", mapping)
        )
    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        roots = materialize(_relabel(mapping, "root", "node", roots))
    return roots.select("node", "root")


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(normalized.filter(F.col("a") != F.col("b")).distinct())


def _select_roots(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: Column) -> Column:
        return F.xxhash64(F.lit(seed), node)

    a, b = F.col("a"), F.col("b")
    min_node = F.when(hash_node(a) < hash_node(b), a).otherwise(b)
    candidates = edges.select(
        F.inline(
            F.array(*(struct_of(node=endpoint, offer=min_node) for endpoint in (a, b)))
        )
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node(F.col("offer"))).alias("root")
    )


def _relabel(
    pairs: DataFrame, column: str, other_column: str, roots: DataFrame
) -> DataFrame:
    lookup = roots.select(F.col("node").alias(column), F.col("root").alias("label"))
    joined = join_lookup(pairs, lookup, column, spread=other_column, how="left")
    return joined.select(other_column, F.coalesce("label", column).alias(column))
