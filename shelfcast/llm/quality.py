"""Quality filtering with cutoffs calibrated to bound the false rejection rate.

All rules tighten together over a predefined grid of strictness steps, so every labelled document
serves as holdout data. Within each stratum, a step is certified if the exact binomial upper bound
on its false rejection rate is within the limit. Steps are nested, which makes this a
fixed-sequence test, and a Bonferroni correction is applied across strata. The bound then holds
simultaneously for all certified steps in all strata, so the same labels can be used to select the
best step ("Learn then Test", Angelopoulos et al., 2021).

The guarantee covers documents that pass the base rules, which always apply.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import expand_struct, let, struct_of
from shelfcast.llm.binomial import upper_confidence_bound
from shelfcast.llm.text import (
    pack_documents,
    row_key,
    text_or_empty,
    unpack_documents,
    non_blank_lines,
    words,
)
from shelfcast.operators.joins import join_lookup, join_sparse
from shelfcast.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_STRICTNESS_STEP = 40
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = "#*$%&|<>"
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects documents whose `measure` is beyond a cutoff.

    The cutoff is interpolated from `lenient` to `strict` as the step increases. `measure` is a SQL
    expression over the fields of `text_counts`. A null value never causes a rejection.
    """

    name: str
    measure: str
    lenient: float
    strict: float

    def cutoff(self, step: Column) -> Column:
        """Return the most extreme value accepted at the given step."""
        return self.lenient + (self.strict - self.lenient) * step / MAX_STRICTNESS_STEP

    def position(self) -> Column:
        """Return the fractional step where the cutoff equals the measure. Higher steps reject."""
        return (
            (F.expr(self.measure) - self.lenient)
            / (self.strict - self.lenient)
            * MAX_STRICTNESS_STEP
        )


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.05),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.5, 0.3),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.95, 0.3),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 20.0, 10.0),
    QualityRule("short_words", "try_divide(word_chars, n_words)", 1.5, 3.0),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.9, 0.2),
    QualityRule("non_letters", "try_divide(n_non_letters, word_chars)", 0.8, 0.25),
)


@dataclass(frozen=True)
class RiskControl:
    """Settings for calibrating the quality rules.

    With probability `confidence`, no stratum's false rejection rate exceeds `max_false_rejection`.
    When choosing among certified steps, `rejection_cost` is the cost of rejecting a good document
    relative to accepting a bad one.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rejection_cost: int = 10
    rules: Sequence[QualityRule] = RULES


def text_counts(text: Column) -> Column:
    """Return a struct of a text's `BASE_COUNTS`, `n_lines`, `n_capitals` and `n_non_letters`."""

    def count_matching_chars(content: Column, pattern: str) -> Column:
        return F.length(content) - F.length(F.regexp_replace(content, pattern, ""))

    def build_counts(content: Column, tokens: Column, lines: Column) -> Column:
        without_symbols = [F.replace(content, F.lit(symbol)) for symbol in _SYMBOLS]
        fields = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": sum(
                F.octet_length(content) - F.octet_length(t) for t in without_symbols
            ),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
            "n_capitals": count_matching_chars(content, r"\p{Lu}\p{Lu}*"),
            "n_non_letters": count_matching_chars(
                F.array_join(tokens, ""), r"[^\p{L}\p{M}]"
            ),
        }
        return struct_of(**{name: count.cast("long") for name, count in fields.items()})

    def tokenize_and_count(content: Column) -> Column:
        parts = struct_of(tokens=words(content), lines=non_blank_lines(content))
        return let(
            parts, lambda part: build_counts(content, part["tokens"], part["lines"])
        )

    return let(text, tokenize_and_count)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by duplicate n-grams, which are found by sorting n-gram hashes."""

    def find_duplicate_hashes(sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes, lambda digest, i: digest == F.get(sorted_hashes, i - 1)
        )

    def find_duplicate_ngrams(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram["digest"] == F.get(sorted_ngrams, i - 1)["digest"])
            | (ngram["digest"] == F.get(sorted_ngrams, i + 1)["digest"]),
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(_NGRAM_SIZE)),
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda digest, i: struct_of(digest=digest, start=i)
        )
        starts = F.sort_array(let(F.sort_array(ngrams), find_duplicate_ngrams)["start"])
        # Check the hashes first: longs sort much faster than structs, and most texts have no repeats.
        has_duplicates = F.size(let(F.sort_array(hashes), find_duplicate_hashes)) > 0
        return F.when(has_duplicates, let(starts, count_covered_words)).otherwise(0)

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - _NGRAM_SIZE),
        lambda start: F.xxhash64(
            *(tokens[start + offset] for offset in range(_NGRAM_SIZE))
        ),
    )
    return F.when(
        F.size(tokens) > _NGRAM_SIZE, let(hashes, count_from_hashes)
    ).otherwise(0)


def measure(docs: DataFrame, config: RiskControl = RiskControl()) -> DataFrame:
    """Compute each row's counts, `base_failed`, and the `first_step` at which a `rule` rejects it."""
    stratum = struct_of(value=F.col(config.stratum)).alias("stratum")
    counts = docs.select(
        "doc_id", row_key(), stratum, expand_struct(text_counts(text_or_empty()))
    )
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    rule_positions = [
        struct_of(
            at=F.least(rule.position(), F.lit(float(MAX_STRICTNESS_STEP))),
            rule=F.lit(rule.name),
        )
        for rule in config.rules
    ]
    first_rejection = F.array_min(F.array(*rule_positions))
    return counts.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | too_repetitive,
            "first_step": F.greatest(F.floor(first_rejection["at"]) + 1, F.lit(0)),
            "rule": first_rejection["rule"],
        }
    )


def calibrate(
    metrics: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Select the lowest-cost certified `step` per stratum, with its statistics and cutoffs.

    Strata without a certified step are omitted. `labels` has `doc_id` and `quality` (1 for good,
    0 for bad); other values are ignored. Duplicate texts count as one trial, which is good if any
    of their labels is. Ties are broken by taking the median step, leaving a margin on both sides.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    trials = (
        metrics.filter(~F.col("base_failed"))
        .select("doc_id", "stratum", "first_step", "key.text_hash")
        .distinct()
        .join(doc_labels, "doc_id")
        .groupBy("stratum", "first_step", "text_hash")
        .agg(F.max("quality").alias("good"))
    )
    histogram = materialize(
        trials.groupBy("stratum", "first_step").agg(
            F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")
        )
    )
    alpha = (1 - config.confidence) / max(
        histogram.select("stratum").distinct().count(), 1
    )
    is_rejected = (F.col("first_step") <= F.col("step")).cast("long")
    certified = (
        histogram.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(MAX_STRICTNESS_STEP)))
        )
        .groupBy("stratum", "step")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(is_rejected * F.col("good")).alias("good_rejected"),
            F.sum("bad").alias("n_bad"),
            F.sum(is_rejected * F.col("bad")).alias("bad_rejected"),
        )
        .withColumn(
            "bound",
            upper_confidence_bound(F.col("good_rejected"), F.col("n_good"), alpha),
        )
        .filter(F.col("bound") <= config.max_false_rejection)
    )
    cost = config.rejection_cost * F.col("good_rejected") - F.col("bad_rejected")
    window = Window.partitionBy("stratum")
    min_cost_steps = certified.withColumn(
        "keep", cost == F.min(cost).over(window)
    ).filter("keep")
    is_median = F.row_number().over(window.orderBy("step")) == F.ceil(
        F.count("*").over(window) / 2
    )
    selected_steps = (
        min_cost_steps.withColumn("keep", is_median).filter("keep").drop("keep")
    )
    cutoffs = struct_of(
        **{rule.name: rule.cutoff(F.col("step")) for rule in config.rules}
    )
    return selected_steps.withColumn("cutoffs", cutoffs)


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return the base counts, `base_failed`, `kept`, `rejected_by` and `bound` for each row.

    Null or empty text has no words and fails the base rules. Null is treated as its own stratum.
    A stratum with too few good labels to certify a step uses only the base rules and has a null
    `bound`. Duplicate rows get identical results, and null IDs are unlabelled. Other input columns
    are ignored. Empty input returns no rows.
    """
    return _apply_quality_rules(docs, labels, config).drop("key")


def filter_quality(
    docs: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns."""
    rejected_keys = (
        _apply_quality_rules(docs, labels, config)
        .filter(~F.col("kept"))
        .select("key")
        .distinct()
    )
    return unpack_documents(
        join_sparse(
            pack_documents(docs), materialize(rejected_keys), "key", "left_anti"
        )
    )


def _apply_quality_rules(
    docs: DataFrame, labels: DataFrame, config: RiskControl
) -> DataFrame:
    metrics = materialize(measure(docs, config))
    steps = materialize(
        calibrate(metrics, labels, config).select("stratum", "step", "bound")
    )
    rejected_by = F.when(F.col("base_failed"), "base").when(
        F.col("first_step") <= F.col("step"), F.col("rule")
    )
    return join_lookup(metrics, steps, "stratum", spread="doc_id", how="left").select(
        "doc_id",
        "key",
        *BASE_COUNTS,
        "base_failed",
        rejected_by.isNull().alias("kept"),
        rejected_by.alias("rejected_by"),
        "bound",
    )
