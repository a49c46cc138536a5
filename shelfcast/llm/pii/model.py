"""Gradient-boosted trees for scoring PII candidates, with per-kind decision thresholds."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.pii.candidates import generate_candidates
from shelfcast.llm.text import text_or_empty
from shelfcast.sources.scratch import materialize, scratch_scope

_THRESHOLD_STEPS = 100
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble compiled to SQL for a `candidate`'s log-odds, with a threshold per kind.

    Both fields are plain data, so the model is JSON-serializable. A kind without a threshold is
    never accepted.
    """

    log_odds: str
    thresholds: Mapping[str, float]

    def scored(self, candidates_col: str) -> Column:
        """Score a `generate_candidates` column, returning `start`, `end`, `kind` and `score`."""
        span_fields = (
            f"candidate.start, candidate.end, candidate.kind, {self.score_sql} AS score"
        )
        return F.expr(
            f"transform({candidates_col}, candidate -> struct({span_fields}))"
        )

    @property
    def score_sql(self) -> str:
        """SQL expression for the probability that a `candidate` is PII."""
        return f"1 / (1 + exp(-({self.log_odds})))"

    def accepts(self, span: Column) -> Column:
        """Return whether a scored span meets the threshold for its kind."""
        accepted = F.lit(False)
        for kind, threshold in self.thresholds.items():
            accepted |= (span["kind"] == kind) & (span["score"] >= threshold)
        return accepted


@dataclass(frozen=True)
class SpanBoostingConfig:
    """Settings for training a `SpanModel` on rows with `text` and ground-truth `spans`.

    A candidate is positive if its kind and offsets match a ground-truth span. An optional integer
    `weight` column sets each row's sample weight. The trees are trained on two thirds of the
    texts: candidates are grouped by features and label, and the top `max_candidates` groups by
    total weight are used. All candidates in the held-out third are used to choose thresholds that
    maximize each kind's recall at a precision of at least `min_precision`.
    """

    n_trees: int = 12
    max_depth: int = 7
    learning_rate: float = 0.5
    min_precision: float = 0.97
    max_candidates: int = 500_000
    seed: int = 42

    def fit(self, annotations: DataFrame) -> SpanModel:
        """Train and calibrate a model. With no training candidates, it accepts nothing."""
        with scratch_scope():
            examples = materialize(self._examples(annotations))
            training = examples.filter(~F.col("held_out"))
            if training.isEmpty():
                return SpanModel("0D", {})
            rows = training.select("weight", "label", "candidate.features.*")
            feature_cols = rows.columns[2:]
            grouped = rows.groupBy("label", *feature_cols).agg(
                F.sum("weight").alias("count")
            )
            ranked = grouped.orderBy(
                F.desc("count"), F.xxhash64(F.lit(self.seed), "label", *feature_cols)
            )
            top_groups = materialize(ranked.limit(self.max_candidates))
            gbt_model = GBTClassifier(
                weightCol="count",
                maxIter=self.n_trees,
                maxDepth=self.max_depth,
                stepSize=self.learning_rate,
                maxBins=64,
                seed=self.seed,
            ).fit(
                VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
                    top_groups
                )
            )
            uncalibrated = SpanModel(_ensemble_to_sql(gbt_model, feature_cols), {})
            thresholds = self._thresholds(examples.filter("held_out"), uncalibrated)
        return SpanModel(uncalibrated.log_odds, thresholds)

    def _examples(self, annotations: DataFrame) -> DataFrame:
        weight = F.col("weight") if "weight" in annotations.columns else F.lit(1)
        texts = annotations.select(
            "spans", weight.alias("weight"), text_or_empty().alias("text")
        )
        split_hash = F.xxhash64(F.lit(self.seed), "text")
        candidate = F.explode(generate_candidates(F.col("text"))).alias("candidate")
        candidates = texts.select(
            "spans", "weight", split_hash.alias("draw"), candidate
        )

        def matches_candidate(span: Column) -> Column:
            same_start, same_end, same_kind = (
                span[f] == F.col("candidate")[f] for f in ("start", "end", "kind")
            )
            return same_start & same_end & same_kind

        return candidates.select(
            "candidate",
            "weight",
            (F.col("draw") % 3 == 0).alias("held_out"),
            F.when(F.exists("spans", matches_candidate), 1).otherwise(0).alias("label"),
        )

    def _thresholds(self, held_out: DataFrame, model: SpanModel) -> dict[str, float]:
        score_bucket = F.floor(F.expr(model.score_sql) * _THRESHOLD_STEPS).alias(
            "level"
        )
        positive_weight = F.col("label") * F.col("weight")
        curve = (
            held_out.select(
                "candidate.kind", score_bucket, "weight", positive_weight.alias("right")
            )
            .groupBy("kind", "level")
            .agg(F.sum("weight").alias("spans"), F.sum("right").alias("right"))
            .withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), "level")))
            .groupBy("kind", "step")
            .agg(F.sum("spans").alias("spans"), F.sum("right").alias("right"))
        )
        # Among thresholds that accept the same spans, use the midpoint to maximize the margin.
        valid_thresholds = (
            curve.filter(F.col("right") >= self.min_precision * F.col("spans"))
            .groupBy("kind", "right", "spans")
            .agg((F.avg("step") / _THRESHOLD_STEPS).alias("threshold"))
        )
        best_threshold = F.max_by("threshold", F.struct("right", -F.col("spans")))
        return dict(
            sorted(valid_thresholds.groupBy("kind").agg(best_threshold).collect())
        )


def _ensemble_to_sql(model: GBTClassificationModel, feature_cols: Sequence[str]) -> str:
    """Compile the ensemble to one SQL expression, so candidates are scored without an explode."""

    def subtree_to_sql(nodes: Iterator[re.Match]) -> str:
        feature_index, threshold, leaf_value = next(nodes).groups()
        if leaf_value:
            return f"{leaf_value}D"
        condition = (
            f"candidate.features.{feature_cols[int(feature_index)]} <= {threshold}D"
        )
        return f"if({condition}, {subtree_to_sql(nodes)}, {subtree_to_sql(nodes)})"

    # MLlib's margin is half the log-odds.
    weighted_trees = zip(model.treeWeights, model.trees, strict=True)
    return " + ".join(
        f"{2 * weight}D * {subtree_to_sql(_NODE_PATTERN.finditer(tree.toDebugString))}"
        for weight, tree in weighted_trees
    )
