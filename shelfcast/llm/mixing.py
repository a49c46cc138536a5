"""Mix sources according to target weights, with exact word budgets.

Each document gets a pseudorandom hash key. A source's budget is split into full epochs and a
remainder. A distributed prefix sum in key order finds the cutoff document that exhausts the
remainder. The plan has one row per source, so it can be applied without shuffling documents.

A null source is treated as its own group. Null or empty text has size 0 and is never sampled. Rows
with the same id, including null, share a key and are sampled together. At the cutoff, they split
the remaining budget in proportion to size, rounded down. `mix` preserves other columns, and empty
input returns no rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import struct_of
from shelfcast.llm.text import WORD_CHARACTER, first_words, unpack_documents, word_count
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.running import with_preceding_sum, with_rank
from shelfcast.sources.scratch import materialize


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized table of `doc_id`, `source` and `size` in words."""
    return materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_rank(sources, [F.asc_nulls_last("source")], "rank")
    index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", F.lit([float(w) for w in weights])[index].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Return `source_size` and `target` per source for a budget of `volume` times the total words.

    Targets are capped at `max_epochs` times the source size, and the excess is redistributed by
    weight. Sources without a positive weight get a target of 0. Multiple weights for the same
    source are summed.
    """
    source_sizes = sizes.groupBy(_source_join_key()).agg(
        F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    sources = materialize(
        source_sizes.join(source_weights, "group", "left").withColumn("weight", weight)
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    # Water-filling: for each source, assume all sources that saturate earlier are capped. The
    # remaining words per unit of weight is a lower bound on the true level, exact for one source.
    order = [cap / weight, "group"]
    cumulative = with_preceding_sum(
        sources.filter(weight > 0), order, cap, "words_before"
    )
    cumulative = with_preceding_sum(cumulative, order, weight, "weight_before")
    remaining_words = volume * (total_words or 0) - F.col("words_before")
    remaining_weight = F.greatest(
        (total_weight or 0.0) - F.col("weight_before"), weight
    )
    level = cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return sources.select(
        "group", "source_size", F.least(cap, level * weight).alias("target")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: float,
    seed: int = 42,
) -> DataFrame:
    """Return a materialized plan with each source's target, full `epochs` and last-epoch cutoff.

    The budget is the rounded target. Rows with keys below `cut_key` are sampled one extra time,
    and rows at `cut_key` contribute `cut_taken` of their `cut_size` words.
    """
    if volume < 0 or max_epochs <= 0:
        raise ValueError("volume must not be negative, and max_epochs must be positive")
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    budgets = compute_source_targets(sizes, weights, volume, max_epochs).withColumns(
        {
            "seed": F.lit(seed),
            "epochs": F.call_function("div", budget, epoch_size),
            "remainder": budget % epoch_size,
        }
    )
    grouped = sizes.groupBy(
        _source_join_key(), _random_key(F.lit(seed), F.col("doc_id")).alias("cut_key")
    )
    key_sizes = materialize(grouped.agg(F.sum("size").alias("cut_size")))
    cumulative = with_preceding_sum(
        key_sizes, ["cut_key"], F.col("cut_size"), "before", by=["group"]
    )
    remaining_words = F.col("remainder") - F.col("before")
    cutoffs = (
        join_lookup(
            cumulative, budgets.select("group", "remainder"), "group", spread="cut_key"
        )
        .filter((remaining_words >= 0) & (remaining_words < F.col("cut_size")))
        .select("group", "cut_key", "cut_size", remaining_words.alias("cut_taken"))
    )
    return materialize(budgets.join(cutoffs, "group", "left"))


def allocate_words(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add `source_size`, `target` and `taken` (words sampled across all copies) to `sizes`."""
    planned = join_lookup(
        sizes.select("*", _source_join_key()), plan, "group", spread="doc_id"
    )
    doc_id, size = F.col("doc_id"), F.col("size")
    sampled_words = _full_copy_count(doc_id) * size + _partial_copy_words(doc_id, size)
    return planned.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
    )


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per sampled copy of a document, preserving its id.

    The last copy of each source's cutoff document is truncated to fit the word budget.
    """
    docs_with_words = docs.filter(F.col("text").rlike(WORD_CHARACTER))
    keyed_docs = docs_with_words.select(_source_join_key(), F.struct("*").alias("doc"))
    doc_id = F.col("doc.doc_id")
    text = F.col("doc.text")
    planned = join_lookup(keyed_docs, plan, "group", spread=doc_id).select(
        "doc",
        _full_copy_count(doc_id).cast("int").alias("copies"),
        _partial_copy_words(doc_id, word_count(text)).alias("words"),
    )
    full_copies = F.array_repeat(F.lit(False), F.col("copies"))
    partial_copy = F.array_repeat(F.lit(True), (F.col("words") > 0).cast("int"))
    copies = planned.withColumn(
        "is_cut", F.explode(F.concat(full_copies, partial_copy))
    )
    return unpack_documents(
        copies, F.when(F.col("is_cut"), first_words(text, F.col("words")))
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct for use as a null-safe join key."""
    return struct_of(source=F.col("source")).alias("group")


def _random_key(seed: Column, doc_id: Column) -> Column:
    return F.xxhash64(F.lit("mix"), seed, doc_id)


def _full_copy_count(doc_id: Column) -> Column:
    is_before_cutoff = _random_key(F.col("seed"), doc_id) < F.col("cut_key")
    return F.col("epochs") + F.when(is_before_cutoff, 1).otherwise(0)


def _partial_copy_words(doc_id: Column, size: Column) -> Column:
    prorated_words = F.call_function(
        "div", size.cast("decimal(18)") * F.col("cut_taken"), F.col("cut_size")
    )
    return F.when(
        _random_key(F.col("seed"), doc_id) == F.col("cut_key"), prorated_words
    ).otherwise(0)
