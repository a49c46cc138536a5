"""Passage-level deduplication using sliding spans of sentences.

A span starts at every sentence. Spans are joined on their digests across the corpus, and every
sentence covered by a span other than the first occurrence is removed. Occurrences are ordered by
`doc_id` (nulls last), then by offset. Only digests, offsets and the texts that contain shared
content are shuffled.

Transcripts and scraped lists often lack punctuation. Such run-on sentences are split with
content-defined chunking, so a passage gets the same boundaries wherever it appears.

Duplicate passages of at least `PASSAGE_WORDS` words are removed at word granularity, regardless of
sentence boundaries, because every window of that length is also a span. Identical windows share an
anchor (a minimizer), so windows are hashed only around anchors that recur outside the sentences
already marked for removal.
"""

import re
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.llm.arrays import struct_of
from shelfcast.llm.spans import merge_spans, replace_spans, transform_with_max_end
from shelfcast.llm.text import pack_documents, row_key, text_or_empty, unpack_documents
from shelfcast.operators.joins import join_lookup, join_sparse, bloom_filter_by_keys
from shelfcast.sources.scratch import materialize

RUN_ON_WORDS = 50
PASSAGE_WORDS = 51

# Two clauses plus a 20-word span fit in any passage of `RUN_ON_WORDS` words, so none is missed.
_CLAUSE_WORDS = 15
_WORD_PATTERN = re.compile(r"\S+")
# Matches ASCII end punctuation followed by optional closing quotes or brackets and whitespace, CJK
# end punctuation, or a newline. The match includes trailing whitespace.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?。！？\n](?:(?<![.!?])\s*|["')\]”»]{0,3}\s+)"""
)
_MAX_DOC_ID = 2**63 - 1
# Each window's anchor is selected from 2 ** 5 word n-grams.
_ANCHOR_BITS = 5
# Indexed by code point. The last entry covers all higher code points, none of which is whitespace.
_IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])


def find_sentence_boundaries(text: str) -> list[int]:
    """Return the start offset of each sentence, followed by the end offset of the text.

    Sentences longer than `RUN_ON_WORDS` words are split into clauses, each treated as a sentence.
    """
    text_start = len(text) - len(text.lstrip())
    offsets = [
        text_start,
        *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text, text_start)),
    ]
    if offsets[-1] < len(text):
        offsets.append(len(text))
    bounds = [text_start]
    for start, end in pairwise(offsets):
        if (
            end - start > 2 * RUN_ON_WORDS
            and len(text[start:end].split()) > RUN_ON_WORDS
        ):
            bounds += _find_clause_starts(text, start, end)
        bounds.append(end)
    return bounds


def _find_clause_starts(text: str, start: int, end: int) -> list[int]:
    """Return the offset of the lowest-hash word in each sliding window of `_CLAUSE_WORDS` words.

    The first word of the sentence is excluded.
    """
    words = _WORD_PATTERN.finditer(text, start, end)
    hashed_words = (
        (word.start(), xxhash.xxh32_intdigest(word[0].encode())) for word in words
    )
    offsets, hashes = np.fromiter(hashed_words, (np.int64, 2))[1:].T
    min_indices = sliding_window_view(hashes, _CLAUSE_WORDS).argmin(axis=1)
    return offsets[np.unique(min_indices + np.arange(len(min_indices)))].tolist()


def find_sentence_spans(
    text: str, min_sentences: int, min_words: int
) -> list[tuple[int, int, bytes, bool]]:
    """Return the shortest span from each sentence that meets `min_sentences` and `min_words`.

    Each span is (start, end, digest, whether it occurred earlier in the text). Whitespace is
    normalized before hashing, and a sentence includes its trailing whitespace.
    """
    bounds = find_sentence_boundaries(text)
    sentences = [text[start:end].split() for start, end in pairwise(bounds)]
    word_offsets = [0, *accumulate(map(len, sentences))]
    normalized = [" ".join(tokens).encode() for tokens in sentences]
    spans, seen = [], set()
    for start, word_offset in enumerate(word_offsets):
        end = max(
            bisect_left(word_offsets, word_offset + min_words, start),
            start + min_sentences,
        )
        if end > len(normalized):
            break
        digest = xxhash.xxh3_128_digest(b" ".join(normalized[start:end]))
        spans.append((bounds[start], bounds[end], digest, digest in seen))
        seen.add(digest)
    return spans


def find_anchored_regions(
    text: str, weights: np.ndarray
) -> list[tuple[int, int, int, bool]]:
    """Group consecutive windows that share an anchor into spans with that anchor's digest.

    A window's anchor is its word n-gram with the lowest hash, computed using `_anchor_weights`.
    """
    offsets, hashes = _hash_words(text)
    n_words = len(weights) + 2**_ANCHOR_BITS - 1
    if len(hashes) < n_words:
        return []
    ngram_hashes = np.correlate(hashes, weights).view(np.int64)
    # Pack the index into the low 32 bits of each hash so the minimum also carries its position.
    minimizers = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes))
    for power in range(_ANCHOR_BITS):
        minimizers = np.minimum(minimizers[: -(2**power)], minimizers[2**power :])
    bounds = np.concatenate(
        [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [len(minimizers)]]
    )
    starts = offsets[bounds[:-1]].tolist()
    ends = offsets[bounds[1:] + n_words - 1].tolist()
    digests = ngram_hashes[minimizers[bounds[:-1]] & 0xFFFFFFFF].tolist()
    regions, seen = [], set()
    for start, end, digest in zip(starts, ends, digests, strict=True):
        regions.append((start, end, digest, digest in seen))
        seen.add(digest)
    return regions


def _anchor_weights(n_words: int) -> np.ndarray:
    """Return an odd hash multiplier for each word of an anchor, given a window of `n_words`."""
    positions = range(n_words - 2**_ANCHOR_BITS + 1)
    return np.array(
        [xxhash.xxh3_64_intdigest(b"%d" % pos) | 1 for pos in positions], np.uint64
    )


def find_word_windows(
    text: str, regions: list[dict], n_words: int
) -> list[tuple[int, int, bytes, bool]]:
    """Return every window of `n_words` words in `regions`, which must be sorted and disjoint.

    The result has the same format as `find_sentence_spans`.
    """
    windows, seen = [], set()
    for region in regions:
        offsets, hashes = _hash_words(text[region["start"] : region["end"]])
        bounds = (offsets + region["start"]).tolist()
        hash_bytes = hashes.tobytes()
        for i in range(len(hashes) - n_words + 1):
            digest = xxhash.xxh3_128_digest(hash_bytes[8 * i : 8 * (i + n_words)])
            windows.append((bounds[i], bounds[i + n_words], digest, digest in seen))
            seen.add(digest)
    return windows


def _hash_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the word start offsets (with the text length appended) and the word hashes."""
    is_space = _IS_SPACE.take(
        np.frombuffer(f" {text}".encode("utf-32-le"), "<u4"), mode="clip"
    )
    starts = np.flatnonzero(is_space[:-1] > is_space[1:])
    hashes = map(xxhash.xxh3_64_intdigest, map(str.encode, text.split()))
    return np.append(starts, len(text)), np.fromiter(hashes, np.uint64, len(starts))


def find_repeated_passages(
    docs: DataFrame, min_sentences: int = 2, min_words: int = 20
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text` and the `removed` spans for each input row.

    A span covers at least `min_sentences` sentences and is extended until it has `min_words` words,
    which avoids chance matches on short sentences. Any `max(PASSAGE_WORDS, min_words)` consecutive
    words also form a span. Texts with no spans, including nulls, are unchanged, and fully
    duplicated texts become empty. Rows with the same id are not deduplicated against each other.
    Other columns are ignored, and empty input returns no rows.
    """
    annotated = _with_removals(docs.select("doc_id", "text"), min_sentences, min_words)
    return annotated.select(
        "doc.doc_id",
        F.coalesce("shortened", "doc.text").alias("text"),
        F.coalesce("removed", F.array()).alias("removed"),
    )


def remove_repeated_passages(
    docs: DataFrame, min_sentences: int = 2, min_words: int = 20
) -> DataFrame:
    """Deduplicate `text` as in `find_repeated_passages`, preserving all rows and columns."""
    return unpack_documents(
        _with_removals(docs, min_sentences, min_words), F.col("shortened")
    )


def _with_removals(docs: DataFrame, min_sentences: int, min_words: int) -> DataFrame:
    if min_sentences < 1:
        raise ValueError("a span needs at least one sentence")
    texts = docs.select(row_key(), text_or_empty().alias("text"))
    spans = _extract_spans(
        texts, lambda t: find_sentence_spans(t, min_sentences, min_words), pa.binary()
    )
    sentence_removals = materialize(_merge_spans_by_key(_find_duplicate_spans(spans)))
    windows = _find_candidate_windows(
        texts, sentence_removals, max(PASSAGE_WORDS, min_words)
    )
    duplicate_spans = sentence_removals.select(
        "key", F.inline("stretches")
    ).unionByName(_find_duplicate_spans(windows).select("key", "start", "end"))
    removals = _merge_spans_by_key(duplicate_spans).withColumnRenamed(
        "stretches", "removed"
    )
    deduped_text = replace_spans(
        F.col("doc.text"), F.col("removed"), lambda _: F.lit("")
    )
    annotated = join_sparse(pack_documents(docs), materialize(removals), "key")
    return annotated.withColumn("shortened", deduped_text)


def _find_candidate_windows(
    texts: DataFrame, removals: DataFrame, n_words: int
) -> DataFrame:
    """Return all occurrences of windows that may be duplicates outside the existing `removals`."""
    weights = _anchor_weights(n_words)
    regions = _extract_spans(
        texts, lambda text: find_anchored_regions(text, weights), pa.int64()
    )
    anchors = materialize(
        _get_uncovered_digests(_find_duplicate_spans(regions), removals)
    )
    prefiltered = bloom_filter_by_keys(regions, anchors, ["digest"])
    candidate_regions = materialize(
        _merge_spans_by_key(join_lookup(prefiltered, anchors, "digest", spread="key"))
    )
    candidate_texts = join_sparse(texts, candidate_regions, "key", "inner").select(
        "key", "text", "stretches"
    )
    return _extract_spans(
        candidate_texts,
        lambda text, spans: find_word_windows(text, spans, n_words),
        pa.binary(),
    )


def _get_uncovered_digests(spans: DataFrame, removals: DataFrame) -> DataFrame:
    """Return the distinct digests of spans not fully covered by their document's `removals`."""

    def make_entry(span: Column, end: Column, digest: Column) -> Column:
        return struct_of(
            start=span["start"], digest=digest, end=end, needed=span["end"]
        )

    def get_digest_if_uncovered(span: Column, max_end: Column) -> Column:
        return F.when(max_end.isNull() | (span["needed"] > max_end), span["digest"])

    # Removals have a null digest, so they sort first for a given start. Only they advance `max_end`.
    removal_entries = F.transform(
        "stretches", lambda s: make_entry(s, s["end"], F.lit(None).cast("long"))
    )
    span_entries = F.transform("spans", lambda s: make_entry(s, F.lit(0), s["digest"]))
    ordered = F.sort_array(
        F.concat(F.coalesce(removal_entries, F.array()), span_entries)
    )
    return (
        spans.groupBy("key")
        .agg(F.collect_set(F.struct("start", "end", "digest")).alias("spans"))
        .join(removals, "key", "left")
        .select(
            F.explode_outer(
                transform_with_max_end(ordered, get_digest_if_uncovered)
            ).alias("digest")
        )
        .where(F.col("digest").isNotNull())
        .distinct()
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return spans after the first occurrence of each digest. `spans` must be materialized."""
    doc_order = F.coalesce("key.doc_id", F.lit(_MAX_DOC_ID))
    first_in_doc = spans.where(~F.col("again"))
    shared_digests = materialize(
        first_in_doc.groupBy("digest")
        .agg(F.min(doc_order).alias("first"), F.max(doc_order).alias("last"))
        .where(F.col("first") < F.col("last"))
        .drop("last")
    )
    prefiltered = bloom_filter_by_keys(first_in_doc, shared_digests, ["digest"])
    duplicates = join_lookup(prefiltered, shared_digests, "digest", spread="key").where(
        doc_order > F.col("first")
    )
    return duplicates.drop("first").unionByName(spans.where("again"))


def _merge_spans_by_key(spans: DataFrame) -> DataFrame:
    """Merge each `key`'s overlapping or adjacent spans into a `stretches` array."""
    grouped = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return grouped.select("key", merge_spans(F.sort_array("spans")).alias("stretches"))


def _extract_spans(
    df: DataFrame, find_spans: Callable[..., list[tuple]], digest_type: pa.DataType
) -> DataFrame:
    """Apply `find_spans` to the non-key columns and materialize one row per span with its `key`."""
    fields = dict(
        start=pa.int32(), end=pa.int32(), digest=digest_type, again=pa.bool_()
    )
    arrow_type = pa.list_(pa.struct(fields))

    @F.arrow_udf(from_arrow_type(arrow_type))
    def spans_udf(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(find_spans, *(column.to_pylist() for column in columns))),
            arrow_type,
        )

    exploded = df.select("key", F.inline_outer(spans_udf(*df.drop("key").columns)))
    return materialize(exploded.where(F.col("digest").isNotNull()))
