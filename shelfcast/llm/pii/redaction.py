"""Detect and redact PII in documents, in a single pass without a shuffle.

Null or empty text yields no spans. IDs may be null or duplicated. Empty input returns no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import expand_struct, struct_of
from shelfcast.llm.pii.candidates import run_detectors, generate_candidates
from shelfcast.llm.pii.detectors import DETECTORS
from shelfcast.llm.pii.model import SpanModel
from shelfcast.llm.spans import replace_spans, transform_with_max_end
from shelfcast.llm.text import unpack_documents


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id` and the PII `spans` of each input row, with spans sorted by start offset.

    Each span has `start`, `end`, `kind`, `score` and a `proven` flag for strict detector matches,
    which are always kept. An accepted candidate is dropped if another span contains it; for
    identical offsets, the higher-scoring one is kept. Other input columns are ignored.
    """
    return _with_spans(docs.select("doc_id", "text"), model).select(
        "doc.doc_id", "spans"
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span with its kind, such as `[EMAIL]`, preserving all rows and columns."""
    redacted = replace_spans(
        F.col("doc.text"),
        F.col("spans"),
        lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
    )
    return unpack_documents(_with_spans(docs, model), redacted)


def _with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    def with_sort_key(span: Column, score: Column, is_verified: bool) -> Column:
        start = span["start"]
        end = span["end"]
        kind = span["kind"]
        sort_key = struct_of(
            start=start, shortness=-end, doubt=F.lit(-1.0) if is_verified else 1 - score
        )
        scored_span = struct_of(
            start=start, end=end, kind=kind, score=score, proven=F.lit(is_verified)
        )
        return struct_of(order=sort_key, span=scored_span)

    def drop_nested_candidate(span: Column, max_end: Column) -> Column:
        return F.when(span["proven"] | max_end.isNull() | (span["end"] > max_end), span)

    text = F.col("text")
    detections = struct_of(
        proven=run_detectors(text, DETECTORS), candidates=generate_candidates(text)
    )
    rows = docs.select(F.struct("*").alias("doc"), expand_struct(detections))
    verified = F.transform("proven", lambda span: with_sort_key(span, F.lit(1.0), True))
    accepted = F.transform(
        F.filter(model.scored("candidates"), model.accepts),
        lambda span: with_sort_key(span, span["score"], False),
    )
    spans = transform_with_max_end(
        F.sort_array(F.concat(verified, accepted))["span"], drop_nested_candidate
    )
    return rows.select("doc", expand_struct(struct_of(spans=spans)))
