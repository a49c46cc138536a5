"""Strategies for joining a large table to a lookup table with one row per key.

The lookup table is broadcast only if its measured size is within the session's
`spark.sql.autoBroadcastJoinThreshold`. All other broadcasts have a fixed size limit.
"""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

HOT_KEYS = 4096
ROWS_PER_SALT = 128
MAX_SALTS = 4096

FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 4
_SATURATED_KEYS_PER_WORD = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized table's uncompressed size is within the broadcast threshold."""
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting.strip().lower()).groups()
    threshold_bytes = int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)
    byte_lengths = [
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = reduce(operator.add, byte_lengths, F.lit(8 * (len(df.columns) + 1)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold_bytes


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a materialized `lookup` if it fits, otherwise fall back to `skewed_join`."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    return skewed_join(rows, lookup, key, spread, how)


def skewed_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting the most frequent keys with a hash of `spread`.

    Any other key has under `1 / HOT_KEYS` of the rows, and its lookup row is not replicated.
    """
    hot_keys = (
        rows.groupBy(F.xxhash64(key).alias("_hot"))
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_hot")
        .limit(HOT_KEYS)
    )
    n_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(MAX_SALTS))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            F.broadcast(hot_keys), F.xxhash64(key) == F.col("_hot"), "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(spread), n_salts))
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def join_sparse(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left or anti join, shuffling only the rows that may have a match.

    Either `lookup` must be materialized, or `keys` must be a materialized table with the same keys.
    """
    if keys is None and fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    candidates, unmatched = split_by_keys(rows, lookup if keys is None else keys, [key])
    joined = candidates.join(lookup.hint("merge"), key, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def bloom_filter_by_keys(
    rows: DataFrame, keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Keep rows whose `columns` may occur in the materialized `keys`, without shuffling `rows`.

    Uses a Bloom filter of at most `FILTER_WORDS` words, so false positives are possible. If there
    are enough keys to saturate the filter, every row passes.
    """
    candidates, _ = split_by_keys(rows, keys, columns)
    return candidates


def split_by_keys(
    rows: DataFrame, keys: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches. See `bloom_filter_by_keys`."""
    n_keys = keys.count()
    if n_keys == 0:
        return rows.limit(0), rows
    if n_keys > FILTER_WORDS * _SATURATED_KEYS_PER_WORD:
        return rows, rows.limit(0)
    key_hash = F.xxhash64(*columns)
    word_index = F.pmod(
        key_hash, F.lit(min(FILTER_WORDS, n_keys // _KEYS_PER_WORD + 1))
    )
    bit_positions = [
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63) for shift in (46, 52, 58)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    is_candidate = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    candidates = probed.filter(is_candidate)
    unmatched = probed.filter(~is_candidate)
    return candidates.select(rows.columns), unmatched.select(rows.columns)
