"""Incremental secret scanning across document versions, deduplicated by content.

Each version's content is a blob, addressed by its SHA-256 hash. A ledger in a shared folder records
the result of each rule version on each blob, including results with no findings. A scan processes
only the (blob, rule) pairs missing from the ledger, then joins the findings back to every row with
that content. The ledger stores offsets, never the secrets themselves.

On the initial scan, nearly all texts are new and are scanned without being shuffled. On later
scans, nearly all are already in the ledger and are filtered out before the shuffle.

Null text is treated as the empty blob. IDs may be null or duplicated, even with different texts;
each row gets the findings for its own text. Empty input returns no rows.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import struct_of
from shelfcast.llm.spans import find_matches, replace_spans
from shelfcast.llm.text import pack_documents, row_key, text_or_empty, unpack_documents
from shelfcast.operators.joins import join_lookup, join_sparse, split_by_keys
from shelfcast.sources.folders import Folder
from shelfcast.sources.scratch import materialize
from shelfcast.sources.sinks import write_parquet
from shelfcast.sources.versions import VersionedFolder

PLACEHOLDER = "[REDACTED]"

_LEDGER_ENTRY_SCHEMA = "blob binary, rules array<long>, spans array<struct<start: int, end: int, rule: long>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects secrets as leftmost non-overlapping matches of `pattern`.

    A match is kept if capture `group` has at least `min_length` characters. Texts are prefiltered
    on the substrings in `clues`, so every possible match must contain one of them.
    """

    kind: str
    pattern: str
    clues: tuple[str, ...] = ("",)
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A 64-bit hash of the rule definition, which changes whenever the rule does."""
        definition = repr(
            (self.kind, self.pattern, self.clues, self.group, self.min_length)
        )
        return int.from_bytes(
            hashlib.sha256(definition.encode()).digest()[:8], signed=True
        )

    def spans(self, text: Column) -> Column:
        """Return the `start`, `end` and `rule` version of each finding."""
        has_keyword = F.exists(
            F.lit(list(self.clues)), lambda keyword: text.contains(keyword)
        )

        def is_long_enough(match: Column) -> Column:
            value = match["value"]
            secret = (
                F.regexp_extract(value, self.pattern, self.group)
                if self.group
                else value
            )
            return F.length(secret) >= self.min_length

        return F.transform(
            F.filter(find_matches(text, self.pattern, has_keyword), is_long_enough),
            lambda match: struct_of(
                start=match["start"], end=match["end"], rule=_version(self)
            ),
        )


BASE_RULES = (
    SecretRule(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        clues=(":", "="),
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}", clues=("AKIA",)),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Extends the base rules with other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}KEY-----",
        clues=("PRIVATE KEY",),
    ),
    SecretRule(
        "github", r"\bgh[opsur]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{60,}", clues=("_",)
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", clues=("xox",)),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", clues=(".eyJ",)
    ),
    SecretRule("bearer", r"(?<=Bearer )[\w.~+/-]{20,}=*", clues=("Bearer ",)),
    SecretRule("userinfo", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", clues=("://",)),
)


class SecretLedger:
    """A record of scanned blobs and their findings, persisted in `folder` across runs.

    Supports one writer at a time. Each scan commits its entries atomically, so an interrupted scan
    leaves the ledger unchanged.
    """

    def __init__(self, folder: Folder, rules: Sequence[SecretRule] = RULES):
        self._spark = folder.spark
        self._scans = VersionedFolder(folder)
        self._rules = list(rules)

    def entries(self) -> DataFrame:
        """Return one row per scan of a `blob`, with the versions of its `rules` and their `spans`."""
        paths = [scan.folder.path for scan in self._scans.newest_first()]
        if not paths:
            return self._spark.createDataFrame([], _LEDGER_ENTRY_SCHEMA).limit(0)
        return self._spark.read.schema(_LEDGER_ENTRY_SCHEMA).parquet(*paths)

    def scan(self, docs: DataFrame, id_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Scan for secrets and return the `id_cols`, `blob` hash and `spans` of each input row.

        Each span has `start`, `end` and `kind`. Spans are sorted by start, then by rule order.
        """
        findings = self._findings(docs, F.struct(*id_cols))
        row = F.col("path").withField("blob", F.lower(F.hex("blob")))
        row = row.withField("spans", F.coalesce("spans", F.array()))
        return findings.select(row.alias("row")).select("row.*")

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each detected secret with `PLACEHOLDER`, preserving all rows and columns."""
        findings = self._findings(docs, F.col("doc_id")).filter(
            F.col("spans").isNotNull()
        )
        spans_by_key = materialize(
            findings.select("key", "spans").dropDuplicates(["key"])
        )
        redacted = replace_spans(
            F.col("doc.text"), F.col("spans"), lambda _: F.lit(PLACEHOLDER)
        )
        return unpack_documents(
            join_sparse(pack_documents(docs), spans_by_key, "key"), redacted
        )

    def _findings(self, docs: DataFrame, id_col: Column) -> DataFrame:
        blob_refs = materialize(
            docs.select(id_col.alias("path"), row_key(), _content_hash())
        )
        self._scan_unseen(docs, blob_refs)

        rank = F.array_position(self._versions(), F.col("rule")).alias("rank")
        kinds = F.lit([rule.kind for rule in self._rules])
        spans = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "rank", "end"))),
            lambda span: struct_of(
                start=span["start"],
                end=span["end"],
                kind=F.element_at(kinds, span["rank"].cast("int")),
            ),
        )
        findings = (
            self.entries()
            .select("blob", F.inline("spans"))
            .select("blob", "start", "end", rank)
            .filter(F.col("rank") > 0)
            .groupBy("blob")
            .agg(spans.alias("spans"))
        )
        return join_lookup(
            blob_refs, materialize(findings), "blob", spread="path", how="left"
        )

    def _scan_unseen(self, docs: DataFrame, blob_refs: DataFrame) -> None:
        applied_rules = F.flatten(F.collect_list("rules")).alias("applied")
        missing_rules = F.array_except(
            self._versions(), F.coalesce("applied", F.array())
        )
        pending = materialize(
            blob_refs.groupBy("blob")
            .agg(F.min("key").alias("key"))
            .join(self.entries().groupBy("blob").agg(applied_rules), "blob", "left")
            .select("key", "blob", missing_rules.alias("rules"))
            .filter(F.size("rules") > 0)
        )
        if pending.isEmpty():
            return
        blobs = self._contents(docs, blob_refs, pending)
        spans_per_rule = [
            F.when(F.array_contains("rules", _version(rule)), rule.spans(F.col("text")))
            for rule in self._rules
        ]
        spans = F.flatten(F.array_compact(F.array(*spans_per_rule)))
        with self._scans.publish("scan") as folder:
            write_parquet(blobs.select("blob", "rules", spans.alias("spans")), folder)

    def _contents(
        self, docs: DataFrame, blob_refs: DataFrame, pending: DataFrame
    ) -> DataFrame:
        """Return one row per pending `blob`, with its missing `rules` and its `text`."""
        # A row can skip the join if its key is unique and it represents a blob no rule has scanned.
        lookup_keys = materialize(
            blob_refs.groupBy("key")
            .count()
            .join(pending.filter(F.size("rules") == len(self._rules)), "key", "left")
            .filter(F.col("blob").isNull() | (F.col("count") > 1))
            .select("key")
        )
        texts = docs.select(row_key(), text_or_empty().alias("text"))
        lookup_texts, new_texts = split_by_keys(texts, lookup_keys, ["key"])
        joined_blobs = join_sparse(
            lookup_texts, pending, "key", "inner"
        ).dropDuplicates(["key"])
        new_blobs = new_texts.select(
            _content_hash(), self._versions().alias("rules"), "text"
        )
        return new_blobs.unionByName(joined_blobs.drop("key"))

    def _versions(self) -> Column:
        return F.array(*map(_version, self._rules))


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")


def _version(rule: SecretRule) -> Column:
    return F.lit(rule.version).cast("long")
