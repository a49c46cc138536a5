"""Toxicity scoring with a weighted lexicon, either supplied or learned from labels.

The weights of a text's lexicon matches, excluding those in exception phrases, are summed and
normalized by text length. A logistic curve maps that density to a score.
"""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.lexicon import STEM_WILDCARD, LexiconMatcher, folded_words
from shelfcast.llm.text import text_or_empty
from shelfcast.operators.joins import join_sparse
from shelfcast.sources.scratch import materialize

# Harmless English phrases containing a word that is often used as an insult.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "fool proof",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin",
    "trash can",
)

STEM_LETTERS = 5
# Smoothing term added to the word count so that one word can't dominate a very short text.
LENGTH_PADDING = 50

# Priors: about 1 in 2,000 terms is a toxicity marker, and 95% of the texts that contain a marker
# are toxic.
_MARKER_LOG_ODDS = math.log(1 / 2000)
_MARKER_PRECISION = 0.95
# Terms with log-odds below this threshold would have a weight under 0.02.
_MIN_EVIDENCE = -4
_N_MINHASH_BUCKETS = 64
_RARE_WORD_LETTERS = 7
_LEVEL_BINS_PER_UNIT = 50

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with positive weights, exception phrases, and logistic calibration coefficients."""

    lexicon: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    intercept: float = -4.0
    slope: float = 3.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score`, `density` per 1,000 words and matched `terms` for each row.

        Null and empty texts score the same as any text with no matches. Ids may be null or
        duplicated, other columns are ignored, and empty input returns no rows.
        """
        matcher_broadcast = docs.sparkSession.sparkContext.broadcast(
            (dict(self.lexicon), self.exceptions)
        )

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matcher = LexiconMatcher(*matcher_broadcast.value)
            for batch in batches:
                densities, terms = [], []
                for tokens in map(folded_words, batch["text"].to_pylist()):
                    matches = matcher.find(tokens)
                    total_weight = sum(weight for weight, _ in matches)
                    densities.append(
                        1000 * total_weight / (len(tokens) + LENGTH_PADDING)
                    )
                    terms.append(sorted({term for _, term in matches}))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "density": pa.array(densities, pa.float64()),
                        "terms": pa.array(terms, pa.list_(pa.string())),
                    }
                )

        matched = _select_texts(docs).mapInArrow(
            match_batches, "doc_id long, density double, terms array<string>"
        )
        score = _logistic(self.intercept + self.slope * F.log1p("density"))
        return matched.select("doc_id", score.alias("score"), "density", "terms")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    max_terms: int | None = None,
) -> ToxicityModel:
    """Fit a lexicon and its logistic curve on all documents whose `toxic` label is 0 or 1.

    The lexicon is broadcast to every executor and includes all terms from `compute_term_weights`.
    If `max_terms` is set, only the terms with the most evidence are kept, and a warning is logged
    if any are dropped. An id with conflicting labels is treated as toxic. Unless both classes are
    present, the lexicon is empty and nothing scores as toxic.
    """
    valid_labels = labels.filter(F.col("toxic").isin(0, 1))
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    training = materialize(
        join_sparse(_select_texts(docs), doc_labels, "doc_id", "inner")
    )
    toxic_rate = training.agg(F.avg("toxic")).first()[0]
    if toxic_rate in (None, 0, 1):
        return ToxicityModel({}, exceptions)
    terms = compute_term_weights(training, toxic_rate)
    if max_terms is not None:
        terms = _select_top_terms(materialize(terms), max_terms)
    model = ToxicityModel(
        dict(sorted(terms.select("term", "weight").collect())), exceptions
    )

    log_density_bin = (
        F.round(F.log1p("density") * _LEVEL_BINS_PER_UNIT) / _LEVEL_BINS_PER_UNIT
    )
    scored = model.score(training).join(doc_labels, "doc_id")
    histogram = (
        scored.groupBy(log_density_bin).agg(F.count("*"), F.sum("toxic")).collect()
    )
    intercept, slope = _fit_logistic_curve(np.array(sorted(histogram), float), model)
    return replace(model, intercept=intercept, slope=slope)


def compute_term_weights(training: DataFrame, toxic_rate: float) -> DataFrame:
    """Return `term`, `weight` and `evidence` (log-odds) for potentially toxic words and stems.

    The weight is the probability that the term is a toxicity marker, multiplied by its precision.
    Near-duplicates share a MinHash bucket (`family`) and count as one text. Otherwise, every rare
    word in a heavily duplicated toxic text would look like a marker.
    """

    @F.arrow_udf("family int, terms array<string>")
    def extract_terms_udf(texts: pa.Array) -> pa.Array:
        arrow_type = pa.struct(
            [("family", pa.int32()), ("terms", pa.list_(pa.string()))]
        )
        return pa.array(
            [_extract_minhash_and_terms(text) for text in texts.to_pylist()], arrow_type
        )

    def estimate_distinct_texts(label: int) -> Column:
        has_label = F.col("toxic") == label
        n_texts = F.count_if(has_label)
        n_buckets = F.bit_count(
            F.bit_or(F.when(has_label, F.col("family")).otherwise(0))
        )
        estimate = -_N_MINHASH_BUCKETS * F.log1p(-n_buckets / _N_MINHASH_BUCKETS)
        return F.when(
            n_buckets < _N_MINHASH_BUCKETS / 2, F.least(n_texts, estimate)
        ).otherwise(n_texts)

    bucket_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("found.family")
    )
    term_counts = (
        training.select("toxic", extract_terms_udf("text").alias("found"))
        .select(
            "toxic",
            bucket_mask.alias("family"),
            F.explode_outer("found.terms").alias("term"),
        )
        .groupBy("term")
        .agg(
            estimate_distinct_texts(1).alias("toxic"),
            estimate_distinct_texts(0).alias("clean"),
        )
    )
    n_toxic, n_clean = F.col("toxic"), F.col("clean")
    marker_rate = max(_MARKER_PRECISION, (1 + toxic_rate) / 2)
    evidence = (
        _MARKER_LOG_ODDS
        + n_toxic * math.log(marker_rate / toxic_rate)
        + n_clean * math.log((1 - marker_rate) / (1 - toxic_rate))
    )
    weight = _logistic(evidence) * n_toxic / (n_toxic + n_clean + 1)
    markers = term_counts.filter(F.col("term").isNotNull() & (evidence > _MIN_EVIDENCE))
    return markers.select("term", weight.alias("weight"), evidence.alias("evidence"))


def _select_top_terms(terms: DataFrame, max_terms: int) -> DataFrame:
    top_terms = terms.orderBy(F.desc("evidence"), "term").limit(max_terms)
    n_dropped, max_weight = (
        terms.join(top_terms, "term", "anti").agg(F.count("*"), F.max("weight")).first()
    )
    if n_dropped:
        _log.warning(
            "max_terms drops %d terms with weights up to %.3f", n_dropped, max_weight
        )
    return top_terms


def _extract_minhash_and_terms(text: str) -> tuple[int, list[str]]:
    """Return the text's MinHash bucket and its distinct words and stems.

    The MinHash is computed over long words, so near-duplicates tend to share a bucket.
    """
    tokens = set(folded_words(text))
    long_words = [token for token in tokens if len(token) >= _RARE_WORD_LETTERS] or [
        text
    ]
    stems = {
        token[:STEM_LETTERS] + STEM_WILDCARD
        for token in tokens
        if len(token) >= STEM_LETTERS
    }
    return min(
        map(xxhash.xxh64_intdigest, map(str.encode, long_words))
    ) % _N_MINHASH_BUCKETS, [*tokens, *stems]


def _fit_logistic_curve(
    histogram: np.ndarray, prior: ToxicityModel
) -> tuple[float, float]:
    """Fit a logistic regression with weak L2 regularization toward the prior's coefficients.

    Each histogram row is (log density, text count, toxic text count).
    """
    log_density, n_texts, n_toxic = histogram.T
    design = np.column_stack([np.ones_like(log_density), log_density])
    prior_coefs = coefs = np.array([prior.intercept, prior.slope])
    l2_penalty = 0.1
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design @ coefs))
        gradient = design.T @ (n_toxic - n_texts * probs) - l2_penalty * (
            coefs - prior_coefs
        )
        hessian = design.T * (
            n_texts * probs * (1 - probs)
        ) @ design + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs + step / max(1, 2 * np.abs(step).max())
    return float(coefs[0]), float(coefs[1])


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
