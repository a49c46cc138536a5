import math
import operator
import random
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.arrays import prefix_scan
from shelfcast.llm.binomial import upper_confidence_bound
from shelfcast.llm.components import connected_components
from shelfcast.llm.spans import merge_spans, replace_spans
from tests.rows import make_df, collect_sorted


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    values = F.slice(F.sequence(F.lit(1), F.lit(40)), 1, F.col("id").cast("int"))
    sums = collect_sorted(
        spark.range(35).select("id", prefix_scan(values, operator.add))
    )
    assert sums == [(n, list(accumulate(range(1, n + 1)))) for n in range(35)]


def test_overlapping_spans_are_merged_and_replaced_by_code_point(spark):
    spans = F.expr("array((1, 4), (2, 3), (3, 5), (5, 6), (8, 9))").cast(
        "array<struct<start: int, end: int>>"
    )
    replaced = replace_spans(F.lit("😀12345\ufeff7é9"), spans, lambda _: F.lit("_"))
    merged, text = spark.range(1).select(merge_spans(spans), replaced).first()
    assert merged == [(1, 6), (8, 9)] and text == "😀__\ufeff7_9"


def test_binomial_upper_bound_is_exact(spark):
    cases = [(0, 1), (0, 90), (3, 20), (19, 21), (25, 700), (400, 1500), (5, 5), (0, 0)]
    trials_df = make_df(spark, "k bigint, n bigint", cases)
    for k, n, bound in collect_sorted(
        trials_df.select("*", upper_confidence_bound(F.col("k"), F.col("n"), 0.01))
    ):
        p = Fraction(bound).limit_denominator(10**9)
        p_numerator, q_numerator = p.numerator, p.denominator - p.numerator
        cdf_numerator = sum(
            math.comb(n, j) * p_numerator**j * q_numerator ** (n - j)
            for j in range(k + 1)
        )
        assert (
            bound == 1
            if k == n
            else cdf_numerator / p.denominator**n == pytest.approx(0.01, rel=1e-7)
        )


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    expected_components = [range(-150, 150), range(1000, 1400), range(2000, 2002)]
    edges = [(n, n + 1) for n in expected_components[0][:-1]] + [
        (1399, n) for n in expected_components[1]
    ]
    edges += [(2000, 2001), (2001, 2000)]
    random.Random(1).shuffle(edges)
    nodes_by_root = {}
    for node, root in collect_sorted(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ):
        nodes_by_root.setdefault(root, []).append(node)
    assert sorted(nodes_by_root.values()) == [
        list(component) for component in expected_components
    ]
