"""Fingerprints for identifying the paragraphs that differ between two versions of a text.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of a text's
distinct paragraphs, defined as lines containing a word. Each paragraph's digest is added to one
cell in each of three hash tables. Subtracting two fingerprints cancels shared paragraphs. Digests
are then recovered from pure cells (those with a single digest) and removed from their other cells,
exposing more pure cells. If this peeling stalls, both sketches are rebuilt with four times as many
cells.

Only non-empty cells are stored. All computation is per row and near-linear in the paragraph count.
Null text is treated as empty, with no paragraphs and an empty fingerprint. Paragraph order and
duplicates are ignored. These are column expressions, so they don't depend on document ids or on
other rows or columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import expand_struct, let, struct_of
from shelfcast.llm.text import non_blank_lines

N_HASH_TABLES = 3
CELLS_PER_TABLE = 32
GROWTH_FACTOR = 4

_PEELING_PASSES = 32
# Enough retries for the largest sketch to have more cells than any text can have paragraphs.
_MAX_RETRIES = 12
_LOW_32_BITS_MASK = 0xFFFFFFFF


def paragraph_digests(text: Column) -> Column:
    """Return the 64-bit digests of the distinct paragraphs."""
    paragraphs = non_blank_lines(F.coalesce(text, F.lit("")))
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def build_sketch(text: Column) -> Column:
    """Return a struct of a text's `cells` and the `digests` needed to build larger sketches."""
    return let(
        paragraph_digests(text),
        lambda digests: struct_of(
            cells=_build_cells(digests, F.lit(CELLS_PER_TABLE)), digests=digests
        ),
    )


def fingerprint(sketch: Column) -> Column:
    """Serialize a sketch's cells to a bounded-length string for storage."""
    fields = ("place", "count", "digest", "check")
    serialized_cells = F.transform(
        sketch["cells"],
        lambda cell: F.concat_ws(":", *(F.hex(cell[name]) for name in fields)),
    )
    return F.array_join(serialized_cells, ",")


def diff_stored_fingerprints(old: Column, new: Column) -> Column:
    """Return the digests `removed` and `added`, using only two stored fingerprints.

    The lists are complete if `decoded` is true, which holds for up to about 60 differing paragraphs.
    """
    return _peel(
        _parse_fingerprint(old), _parse_fingerprint(new), F.lit(CELLS_PER_TABLE)
    )


def diff_sketches(old: Column, new: Column) -> Column:
    """Return all digests `removed` and `added` between two sketches, and the `n_cells` required.

    `likeness` is the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """

    def try_decode(previous: Column, width: Column) -> Column:
        is_first_attempt = width == CELLS_PER_TABLE
        old_cells, new_cells = (
            F.when(is_first_attempt, sketch["cells"]).otherwise(
                _build_cells(sketch["digests"], width)
            )
            for sketch in (old, new)
        )
        return F.when(previous["decoded"], previous).otherwise(
            _peel(old_cells, new_cells, width)
        )

    def build_result(diff: Column) -> Column:
        intersection_size = F.size(old["digests"]) - F.size(diff["removed"])
        union_size = F.size(old["digests"]) + F.size(diff["added"])
        result = struct_of(
            removed=F.sort_array(diff["removed"]),
            added=F.sort_array(diff["added"]),
            n_cells=diff["n_cells"],
            likeness=F.coalesce(
                F.try_divide(intersection_size, union_size), F.lit(1.0)
            ),
        )
        return F.when(diff["decoded"], result).otherwise(
            F.raise_error("peeling never finished")
        )

    widths = F.lit(
        [CELLS_PER_TABLE * GROWTH_FACTOR**retry for retry in range(_MAX_RETRIES + 1)]
    )
    empty_diff = struct_of(
        removed=_empty_digest_array(), added=_empty_digest_array(), n_cells=F.lit(0)
    )
    return F.aggregate(
        widths, empty_diff.withField("decoded", F.lit(False)), try_decode, build_result
    )


def compare_versions(
    pairs: DataFrame, old_column: str = "text", new_column: str = "new_text"
) -> DataFrame:
    """Return `doc_id` and the `diff_sketches` result for two text columns of each input row."""
    sketches = F.transform(
        F.array(old_column, new_column), lambda text: build_sketch(text)
    )
    return pairs.select(
        "doc_id",
        expand_struct(let(sketches, lambda pair: diff_sketches(pair[0], pair[1]))),
    )


def _build_cells(digests: Column, width: Column) -> Column:
    return _merge_cell_entries(_build_cell_entries(digests, 1, width))


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest).bitwiseAND(_LOW_32_BITS_MASK)


def _build_cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Build one cell entry per digest and hash table."""

    def build_entry(digest: Column, table: Column) -> Column:
        cell_index = table * width + F.pmod(F.xxhash64(table + width, digest), width)
        return struct_of(
            place=cell_index, count=F.lit(count), digest=digest, check=_checksum(digest)
        )

    tables = F.sequence(F.lit(0), F.lit(N_HASH_TABLES - 1))
    return F.flatten(
        F.transform(
            digests,
            lambda digest: F.transform(
                tables, lambda table: build_entry(digest, table)
            ),
        )
    )


def _merge_cell_entries(entries: Column) -> Column:
    """Merge and sort entries by cell index (`place`), dropping cells that cancel out."""

    def merge(left: Column, right: Column) -> Column:
        return struct_of(
            place=left["place"],
            count=left["count"] + right["count"],
            digest=left["digest"].bitwiseXOR(right["digest"]),
            check=left["check"].bitwiseXOR(right["check"]),
        )

    def merge_groups(unsorted: Column, keys: Column) -> Column:
        def get_entry(key: Column) -> Column:
            return unsorted[key.bitwiseAND(_LOW_32_BITS_MASK).cast("int")]

        def mark_group_start(key: Column, i: Column) -> Column:
            return F.when(
                (i == 0) | (key.bitwiseXOR(F.get(keys, i - 1)) > _LOW_32_BITS_MASK), i
            )

        def reduce_group(start: Column, next_start: Column) -> Column:
            remaining_keys = F.slice(
                keys, start + 2, F.coalesce(next_start, F.size(keys)) - start - 1
            )
            return F.aggregate(
                remaining_keys,
                get_entry(keys[start]),
                lambda acc, key: merge(acc, get_entry(key)),
            )

        return let(
            F.array_compact(F.transform(keys, mark_group_start)),
            lambda starts: F.transform(
                starts, lambda start, i: reduce_group(start, F.get(starts, i + 1))
            ),
        )

    def sort_and_merge(unsorted: Column) -> Column:
        # Pack the cell index and array index into one key, since longs sort faster than structs.
        keys = F.transform(
            unsorted, lambda entry, i: F.shiftleft(entry["place"], 32) + i
        )
        return let(
            F.sort_array(keys), lambda sorted_keys: merge_groups(unsorted, sorted_keys)
        )

    cells = let(entries, sort_and_merge)
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell["digest"] != 0))


def _peel(old: Column, new: Column, width: Column) -> Column:
    def find_pure_digests(cells: Column, count: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (cell["check"] == _checksum(cell["digest"])),
        )
        return F.array_distinct(pure_cells["digest"])

    def remove_digests(state: Column, recovered: Column) -> Column:
        removed = recovered["removed"]
        added = recovered["added"]
        entries = F.concat(
            state["cells"],
            _build_cell_entries(removed, -1, width),
            _build_cell_entries(added, 1, width),
        )
        return struct_of(
            cells=_merge_cell_entries(entries),
            removed=F.concat(state["removed"], removed),
            added=F.concat(state["added"], added),
            stuck=F.size(removed) + F.size(added) == 0,
        )

    def peel_step(state: Column, _: Column) -> Column:
        recovered = struct_of(
            removed=find_pure_digests(state["cells"], 1),
            added=find_pure_digests(state["cells"], -1),
        )
        is_done = state["stuck"] | (F.size(state["cells"]) == 0)
        return F.when(is_done, state).otherwise(
            let(recovered, lambda bound: remove_digests(state, bound))
        )

    negated = F.transform(new, lambda cell: cell.withField("count", -cell["count"]))
    initial_state = struct_of(
        cells=_merge_cell_entries(F.concat(old, negated)),
        removed=_empty_digest_array(),
        added=_empty_digest_array(),
        stuck=F.lit(False),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PEELING_PASSES)),
        initial_state,
        peel_step,
        lambda state: struct_of(
            removed=state["removed"],
            added=state["added"],
            n_cells=N_HASH_TABLES * width,
            decoded=F.size(state["cells"]) == 0,
        ),
    )


def _parse_fingerprint(serialized: Column) -> Column:
    def parse_hex(digits: Column) -> Column:
        return F.conv(digits, 16, -10).cast("long")

    def parse_cell(fields: Column) -> Column:
        cell_index, count, digest, checksum = (parse_hex(fields[i]) for i in range(4))
        return struct_of(
            place=cell_index, count=count.cast("int"), digest=digest, check=checksum
        )

    serialized_cells = F.array_remove(
        F.split(F.coalesce(serialized, F.lit("")), ","), ""
    )
    return F.transform(
        serialized_cells, lambda text: let(F.split(text, ":"), parse_cell)
    )


def _empty_digest_array() -> Column:
    return F.array().cast("array<long>")
