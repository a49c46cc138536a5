"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize
from tests.rows import make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "no\u00a0break\u2003here \x1c\x85 İstanbul ÉTÉ ß",
    "\ufeff😀 é 漢字。次の文！ \x00 end",
]

# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "key doc row group rank size count spans blob path shard slot fingerprint kept step score "
    "removed shortened ids data seed epochs words copies candidates _salt _word _range"
).split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "ré",
        "su",
        "ta",
        "vo",
        "ch",
        "an",
        "er",
        "un",
        "pe",
        "do",
    ]
    separators = [" "] * 27 + [". "] * 2 + [".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(separators) for word in words).rstrip(". \n") + "."


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Materialize a DataFrame from (doc_id, text[, lang[, source]]), adding `CONFLICTING_COLUMNS`."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    ddl = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    return materialize(
        make_df(spark, ddl, rows_with_length).repartition(2).withColumns(extra_columns)
    )


def labels(spark: SparkSession, label_col: str, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, f"doc_id bigint, {label_col} int", rows)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted in the same order as `tests.rows.collect_sorted`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def check_passthrough_and_collect(result: DataFrame, docs: DataFrame) -> list[tuple]:
    """Return sorted (doc_id, text) pairs, asserting that the other columns of `docs` are preserved."""
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    return sort_rows((row.doc_id, row.text) for row in rows)
