"""Helpers for splitting text into words and lines, and for keying document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace, preserving order."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), 0)


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return F.coalesce(F.array_size(words(text)), F.lit(0)).cast("long")


def first_words(text: Column, n_words: Column) -> Column:
    """Truncate `text` after its first `n_words` words."""
    segments = F.split(text, f"(?<={WORD_CHARACTER})(?={SPACE})")
    return F.array_join(F.slice(segments, 1, n_words.cast("int")), "")


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))


def row_key() -> Column:
    """Return a non-null join key named `key` that distinguishes texts with the same id."""
    # Cast to the exact type of a materialized key so that joins can reuse the partitioning.
    key = F.struct("doc_id", F.xxhash64("text"))
    return key.cast("struct<doc_id: long, text_hash: long>").alias("key")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack each row into a `doc` struct alongside its `key` to avoid column name collisions."""
    return docs.select(row_key(), F.struct("*").alias("doc"))


def unpack_documents(
    packed_docs: DataFrame, new_text: Column | None = None
) -> DataFrame:
    """Restore the original columns, updating `text` and `n_chars` where `new_text` is not null."""
    if new_text is None:
        return packed_docs.select("doc.*")
    text = F.col("text")
    updated_doc = F.col("doc").withField("text", text)
    doc_schema = packed_docs.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        updated_doc = updated_doc.withField(
            "n_chars", F.length(text).cast(doc_schema["n_chars"].dataType)
        )
    doc = F.when(text.isNull(), F.col("doc")).otherwise(updated_doc)
    with_new_text = packed_docs.select(
        "doc", F.explode(F.array(new_text)).alias("text")
    )
    return with_new_text.select(doc.alias("doc")).select("doc.*")
