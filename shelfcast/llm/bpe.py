"""BPE encoding that tokenizes text shared between documents only once.

Content-defined chunking with a rolling hash splits a passage into the same chunks regardless of
its position. Only digests are shuffled to find chunks that occur in multiple documents. Each shared
chunk is extracted from one document and encoded, and its token ids are joined to every document
containing it. The remaining text is encoded in place, and `TokenStitcher` corrects the tokens at
chunk boundaries.

Duplicate rows, such as the epochs of a mixture, count as one document and cause no shuffle.
Consecutive duplicates reuse the same encoding.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import let, struct_of
from shelfcast.llm.text import row_key, text_or_empty
from shelfcast.llm.vocabulary import TokenStitcher, load_vocabulary, is_utf8_start_byte
from shelfcast.operators.joins import (
    join_lookup,
    join_sparse,
    bloom_filter_by_keys,
    skewed_join,
)
from shelfcast.sources.scratch import materialize

MIN_CHUNK_BYTES = 128
MEAN_BYTES_BETWEEN_CUTS = 256

_GEAR_TABLE = np.array(
    [xxhash.xxh64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)


def find_chunk_boundaries(data: bytes) -> list[int]:
    """Return byte offsets from 0 to the end, splitting where the 16-byte Gear hash is low."""
    byte_values = np.frombuffer(data, np.uint8)
    hashes = _GEAR_TABLE.take(byte_values)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    candidates = (
        np.flatnonzero(hashes[:-MIN_CHUNK_BYTES] < (1 << 16) // MEAN_BYTES_BETWEEN_CUTS)
        + 1
    )
    boundaries = [0]
    for offset in candidates[is_utf8_start_byte(byte_values[candidates])].tolist():
        if offset - boundaries[-1] >= MIN_CHUNK_BYTES:
            boundaries.append(offset)
    return [*boundaries, len(data)] if data else boundaries


def chunk_documents(docs: DataFrame) -> DataFrame:
    """Return one row per chunk: document `key`, byte offsets `start` and `end`, and `digest`."""

    def hash_chunks(data: bytes) -> list[tuple[int, int, bytes]]:
        spans = pairwise(find_chunk_boundaries(data))
        return [
            (start, end, xxhash.xxh3_128_digest(data[start:end]))
            for start, end in spans
        ]

    @F.arrow_udf("array<struct<start: int, end: int, digest: binary>>")
    def chunk_texts(texts: pa.Array) -> pa.Array:
        chunk_type = pa.struct(
            [("start", pa.int32()), ("end", pa.int32()), ("digest", pa.binary())]
        )
        return pa.array(
            [hash_chunks(data) for data in texts.to_pylist()], pa.list_(chunk_type)
        )

    chunks = _select_text_bytes(docs).select("key", F.inline_outer(chunk_texts("data")))
    return chunks.filter(F.col("digest").isNotNull())


class BpeCodec:
    """Encoder and decoder that matches the tokenizers library for the tokenizer file at `path`.

    Special tokens are never added, but any present in the text are encoded to their ids and
    restored on decoding.
    """

    def __init__(self, spark: SparkSession, path: str):
        encoding, token_bytes = load_vocabulary(path)
        self._id_type = "<u2" if len(token_bytes) <= 1 << 16 else "<u4"
        self._encoding = spark.sparkContext.broadcast(encoding)
        self._token_bytes = spark.sparkContext.broadcast(token_bytes)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, token `ids` and `reused_bytes` (bytes in shared chunks) per input row.

        Null or empty text yields no tokens. Document ids may be null or duplicated, even with
        different texts. Other columns are ignored, and empty input returns no rows.
        """
        chunks = materialize(chunk_documents(docs))
        shared_chunks = materialize(
            chunks.groupBy("digest")
            .agg(
                F.min(F.struct("key", "start", "end")).alias("first"),
                F.max("key").alias("last"),
            )
            .filter(F.col("first.key") != F.col("last"))
            .select("digest", "first.*")
        )
        candidates = bloom_filter_by_keys(chunks, shared_chunks, ["digest"])
        occurrences = materialize(
            join_lookup(
                candidates, shared_chunks.select("digest"), "digest", spread="key"
            ).distinct()
        )
        reused_chunks = (
            skewed_join(
                occurrences,
                self._encode_shared(docs, shared_chunks),
                "digest",
                spread="key",
            )
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_list(F.struct("start", "end", "ids"))).alias(
                    "reused"
                )
            )
        )
        return self._assemble(
            join_sparse(
                _select_text_bytes(docs), reused_chunks, "key", keys=occurrences
            )
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        token_bytes = self._token_bytes

        @F.arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = pa.array([*token_bytes.value, b""], pa.binary())
            unknown_id = len(vocabulary) - 1
            for batch in batches:
                flat_ids = batch.values.fill_null(unknown_id).to_numpy()
                indices = np.where(
                    (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
                )
                tokens = pa.ListArray.from_arrays(
                    batch.offsets, vocabulary.take(indices)
                )
                text_bytes = pc.binary_join(tokens, b"").to_pylist()
                decoded = pa.array(
                    [data.decode(errors="replace") for data in text_bytes], pa.string()
                )
                yield pc.if_else(batch.is_valid(), decoded, None)

        return decode_batches(ids)

    def _encode_shared(self, docs: DataFrame, shared_chunks: DataFrame) -> DataFrame:
        """Return the `digest` and packed token `ids` of each shared chunk."""
        encoding = self._encoding
        token_bytes = self._token_bytes
        id_type = self._id_type

        @F.arrow_udf("binary")
        def encode_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            stitcher = TokenStitcher(encoding.value, token_bytes.value)
            for batch in batches:
                encoded = (stitcher.append_text([], data) for data in batch.to_pylist())
                yield pa.array(
                    [np.array(ids, id_type).tobytes() for ids in encoded], pa.binary()
                )

        def extract_chunks(data: Column) -> Column:
            return F.transform(
                "wanted",
                lambda chunk: struct_of(
                    digest=chunk["digest"],
                    piece=F.substring(
                        data, chunk["start"] + 1, chunk["end"] - chunk["start"]
                    ),
                ),
            )

        spans = F.collect_list(F.struct("digest", "start", "end")).alias("wanted")
        spans_by_doc = shared_chunks.groupBy("key").agg(spans)
        source_docs = join_sparse(
            _select_text_bytes(docs), spans_by_doc, "key", "inner", keys=shared_chunks
        )
        chunks = source_docs.dropDuplicates(["key"]).select(
            F.inline(let(F.col("data"), extract_chunks))
        )
        return chunks.select("digest", encode_chunks("piece").alias("ids"))

    def _assemble(self, texts: DataFrame) -> DataFrame:
        encoding = self._encoding
        token_bytes = self._token_bytes
        id_type = self._id_type

        def encode_document(
            stitcher: TokenStitcher, data: bytes, reused_chunks: list[dict] | None
        ) -> np.ndarray:
            ids, offset = [], 0
            for chunk in reused_chunks or ():
                stitcher.append_text(ids, data[offset : chunk["start"]])
                stitcher.append_ids(ids, np.frombuffer(chunk["ids"], id_type).tolist())
                offset = chunk["end"]
            return np.array(stitcher.append_text(ids, data[offset:]), np.int32)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            stitcher = TokenStitcher(encoding.value, token_bytes.value)
            for batch in batches:
                rows = zip(
                    batch["data"].to_pylist(), batch["reused"].to_pylist(), strict=True
                )
                encoded = []
                for row, duplicates in groupby(rows):
                    encoded += [encode_document(stitcher, *row)] * len(list(duplicates))
                ids = pa.array(encoded, pa.list_(pa.int32()))
                yield batch.select(["doc_id", "reused_bytes"]).add_column(1, "ids", ids)

        reused_bytes = F.aggregate(
            "reused", F.lit(0), lambda acc, chunk: acc + chunk["end"] - chunk["start"]
        )
        return texts.select(
            F.col("key.doc_id").cast("long").alias("doc_id"),
            F.coalesce(reused_bytes, F.lit(0)).alias("reused_bytes"),
            "data",
            "reused",
        ).mapInArrow(encode_batches, "doc_id long, ids array<int>, reused_bytes int")


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), text_or_empty().cast("binary").alias("data"))
