import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.quality import (
    BASE_COUNTS,
    MAX_STRICTNESS_STEP,
    RiskControl,
    calibrate,
    filter_quality,
    evaluate_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    sort_rows,
    labels,
    check_passthrough_and_collect,
    generate_prose,
)
from tests.rows import make_df, collect_sorted


def compute_reference_counts(text: str | None) -> tuple:
    tokens = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(tokens) < 50 or 100 * len(repeated_indices) > 50 * len(tokens),
    )


def generate_low_quality_text(seed: int) -> str:
    """Generate symbol-heavy text for even seeds and uppercase text for odd seeds."""
    return [
        generate_prose(seed, 80).replace(" ", "### "),
        generate_prose(seed, 80).upper(),
    ][seed % 2]


HIGH_QUALITY_ROWS = [
    (n, generate_prose(n, 80), ["en", None][n % 2]) for n in range(240)
]
LOW_QUALITY_ROWS = [
    (n, generate_low_quality_text(n // 2), ["en", None][n % 2]) for n in range(300, 340)
]
SPARSE_LABEL_ROWS = [
    (400, generate_prose(400, 80), "fr"),
    (401, generate_low_quality_text(401), "fr"),
]
QUALITY_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "a a a",
    "a a a a",
    "a b c x a b c\n\n \na b c x a b c\n \n<>|",
    generate_prose(1, 49),
    generate_prose(2, 50),
    " ".join(map(str, [*range(25), *range(75)])),
    " ".join(map(str, [*range(25), *range(74)])),
    generate_prose(3, 40_000) + "\n" + generate_prose(3, 10_000),
]
ROWS = [
    *HIGH_QUALITY_ROWS,
    *LOW_QUALITY_ROWS,
    *SPARSE_LABEL_ROWS,
    *enumerate(QUALITY_EDGE_CASES, 500),
    HIGH_QUALITY_ROWS[0],
    LOW_QUALITY_ROWS[0],
    (None, generate_prose(4, 90)),
]
LABELS = [*((n, 1) for n in range(220)), *((n, 0) for n in range(300, 320))]
LABELS += [(400, 1), (401, 0), (0, 1), (221, None), (None, 0), (9999, 1)]


@pytest.fixture(scope="module")
def verdicts(cluster):
    return evaluate_quality(
        documents(cluster, ROWS), labels(cluster, "quality", LABELS)
    ).collect()


def test_base_counts_match_reference(verdicts):
    columns = ("doc_id", *BASE_COUNTS, "base_failed")
    actual = sort_rows([row[column] for column in columns] for row in verdicts)
    assert actual == sort_rows(
        (doc_id, *compute_reference_counts(text)) for doc_id, text, *_ in ROWS
    )


def test_rules_reject_only_low_quality_documents_in_calibrated_strata(verdicts):
    rule_rejections = {
        r.doc_id: r.rejected_by for r in verdicts if not (r.kept or r.base_failed)
    }
    expected_rejections = {
        doc_id: ["symbols", "capitals"][doc_id // 2 % 2]
        for doc_id, *_ in LOW_QUALITY_ROWS
    }
    assert rule_rejections == expected_rejections | {
        512: "non_letters",
        514: "repeated_words",
    }
    assert not any(row.kept for row in verdicts if row.base_failed)
    assert {row.doc_id for row in verdicts if row.bound is None} == {400, 401}


def test_filter_returns_accepted_rows_with_all_columns(spark, verdicts):
    docs = documents(spark, ROWS)
    filtered_rows = check_passthrough_and_collect(
        filter_quality(docs, labels(spark, "quality", LABELS)), docs
    )
    assert [row[:1] for row in filtered_rows] == sort_rows(
        [row.doc_id] for row in verdicts if row.kept
    )


def test_false_rejection_bound_holds_in_all_strata_when_cost_favors_stricter_steps(
    spark,
):
    """Step s has a true false rejection rate of (s + 1) / 200; each step rejects more bad texts."""
    is_good = F.col("id") % 2 == 0
    metrics_df = spark.range(40 * 1600).select(
        F.col("id").alias("doc_id"),
        F.struct(F.col("id").alias("text_hash")).alias("key"),
        F.floor(F.col("id") / 1600).alias("stratum"),
        F.lit(False).alias("base_failed"),
        F.pmod(
            F.xxhash64("id"), F.when(is_good, 200).otherwise(MAX_STRICTNESS_STEP)
        ).alias("first_step"),
        is_good.cast("int").alias("quality"),
    )
    risk_control = RiskControl(rejection_cost=1)
    calibration_rows = calibrate(
        metrics_df.drop("quality"), metrics_df, risk_control
    ).collect()
    assert len(calibration_rows) == 40
    assert all(
        0 < (row.step + 1) / 200 <= risk_control.max_false_rejection
        for row in calibration_rows
    )


def test_calibration_corrects_for_multiple_strata_and_deduplicates_trials(spark):
    # A single stratum needs 59 trials with no false rejections; three strata need 80 each.
    trials = [("enough", n) for n in range(80)] + [("short", n) for n in range(79)]
    trials += [("copies", 0)] * 500
    rows = [(doc_id, *trial) for doc_id, trial in enumerate(trials)]
    metrics_df = make_df(
        spark, "doc_id bigint, stratum string, text_hash int", rows
    ).withColumns(
        {
            "key": F.struct("text_hash"),
            "base_failed": F.lit(False),
            "first_step": F.lit(99),
        }
    )
    labels_df = labels(spark, "quality", [(doc_id, 1) for doc_id, *_ in rows])
    assert collect_sorted(calibrate(metrics_df, labels_df), "stratum", "n_good") == [
        ("enough", 80)
    ]


def test_handles_empty_input(spark, no_documents):
    assert evaluate_quality(no_documents, labels(spark, "quality", [])).isEmpty()
