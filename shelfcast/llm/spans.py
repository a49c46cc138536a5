"""Column expressions to find, merge and replace text spans within a row, without a shuffle.

A span is a struct with at least `start` and `end` fields.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.arrays import let, prefix_scan, struct_of

CONTEXT_CHARS = 32

# UTF-32 allows constant-time access by character offset; UTF-8 requires a scan from the start.
_FIXED_WIDTH_ENCODING = "UTF-32"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_matches(text: Column, pattern: str, prefilter: Column | None = None) -> Column:
    """Return the leftmost non-overlapping matches of a regex as an array of spans.

    Each span has `start`, `end`, the matched `value`, and the context `before` and `after` it, up
    to the adjacent match. `pattern` must never match the empty string. `prefilter` is a cheap
    predicate that must be true for every text containing a match.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: struct_of(
                start=end - F.length(values[i]),
                end=end,
                value=values[i],
                before=F.right(gaps[i], F.lit(CONTEXT_CHARS)),
                after=F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)),
            ),
        )

    def build_spans_if_matched(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: build_spans(values, gaps)),
        )

    matches = let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_if_matched)
    return F.coalesce(
        matches if prefilter is None else F.when(prefilter, matches), F.array()
    )


def transform_with_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(span, max_end)` to each span and drop null results.

    `spans` must be sorted by start. `max_end` is the maximum end offset of the preceding spans, or
    null for the first span.
    """

    def apply_func(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: F.transform(
                sorted_spans, lambda span, i: func(span, F.get(max_ends, i - 1))
            ),
        )

    return F.filter(let(spans, apply_func), lambda result: result.isNotNull())


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. `spans` must be sorted by start."""

    def mark_group_start(span: Column, max_end: Column) -> Column:
        starts_group = max_end.isNull() | (span["start"] > max_end)
        return F.when(starts_group, struct_of(start=span["start"], last_end=max_end))

    def build_merged(ordered: Column, starts: Column) -> Column:
        return F.transform(
            starts,
            lambda group, i: struct_of(
                start=group["start"],
                end=F.coalesce(
                    F.get(starts, i + 1)["last_end"], F.array_max(ordered["end"])
                ),
            ),
        )

    return let(
        spans,
        lambda ordered: let(
            transform_with_max_end(ordered, mark_group_start),
            lambda starts: build_merged(ordered, starts),
        ),
    )


def replace_spans(
    text: Column, spans: Column, placeholder: Callable[[Column], Column]
) -> Column:
    """Replace each span in `text` with `placeholder(span)`. `spans` must be sorted by start.

    Overlapping spans share the first span's placeholder. Returns null if there are no spans.
    """

    def decode_slice(encoded: Column, start: Column, end: Column) -> Column:
        byte_slice = F.substring(encoded, 4 * start + 1, 4 * (end - start))
        return F.decode(
            F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), _FIXED_WIDTH_ENCODING
        )

    def rebuild_text(ordered: Column, encoded: Column) -> Column:
        def build_segment(span: Column, max_end: Column) -> Column:
            start = F.coalesce(max_end, F.lit(0))
            prefix = decode_slice(encoded, start, span["start"])
            return F.when(span["start"] >= start, F.concat(prefix, placeholder(span)))

        suffix = decode_slice(encoded, F.array_max(ordered["end"]), F.length(text))
        return F.concat(
            F.array_join(transform_with_max_end(ordered, build_segment), ""), suffix
        )

    return let(
        spans,
        lambda ordered: F.when(
            F.size(ordered) > 0,
            let(
                F.encode(text, _FIXED_WIDTH_ENCODING),
                lambda encoded: rebuild_text(ordered, encoded),
            ),
        ),
    )
