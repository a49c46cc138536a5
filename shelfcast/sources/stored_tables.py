"""Parquet tables maintained by merge, refresh and streaming jobs.

Writes are atomic and safe to retry after a failure.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.dedup import dedup_keep_last
from shelfcast.operators.joins import split_by_keys
from shelfcast.sources.commits import CommitLog
from shelfcast.sources.folders import Folder, ManagedFolder
from shelfcast.sources.versions import VersionedFolder

RETENTION_SETTING = "spark.shelfcast.keepVersions"

_TOMBSTONE = "_removed"
_VERSION = "_version"
_PERIOD = "_period"
_LAYER_GROWTH_FACTOR = 2


class KeyedTable:
    """A merge-on-read table with one row per non-null key.

    If `date` is a key column, the table is partitioned by `period`. Each partition consists of a
    base layer followed by delta layers, and a write adds a layer to each affected partition. When
    a partition exceeds `compact_after` layers, its newest layers are compacted, but never with a
    much larger one, so write cost scales with the changes rather than the table size. Each
    version's manifest lists the active layers.

    Superseded layers are retained for readers of older versions. If `RETENTION_SETTING` is set,
    this instance deletes the layers it wrote once they have been inactive for that many versions.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        period: str = "month",
        compact_after: int = 16,
    ):
        self._folder = folder
        self._manifests = CommitLog(folder / "manifests")
        self._keys = list(keys)
        self._period = period
        self._compact_after = compact_after
        self._last_in_use: dict[ManagedFolder, int] = {}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._manifests.count() > 0

    def period(self) -> Column:
        """Return the partition expression: the period start date, or `all` without a `date` key."""
        has_date_key = "date" in self._keys
        return (
            F.trunc("date", self._period).cast("string")
            if has_date_key
            else F.lit("all")
        )

    def periods(self) -> list[str]:
        """List the stored partition values."""
        return list(self._manifest()["layers"])

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self._add_layer(
            self._stamped(rows.withColumn(_TOMBSTONE, F.lit(False))), "full", {}
        )

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert `rows`, replacing existing rows with matching keys.

        Returns the stored copy of `rows` so downstream steps can avoid recomputing them.
        """
        return _drop_tombstones(self._amend(rows.withColumn(_TOMBSTONE, F.lit(False))))

    def apply(self, changes: DataFrame) -> None:
        """Apply the inserts, updates and deletes produced by `diff`."""
        self._amend(
            changes.select(*self._keys, "new.*", F.isnull("new").alias(_TOMBSTONE))
        )

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given `periods`, unaffected by later writes."""
        manifest = self._manifest()
        stacks = [
            stack
            for period, stack in manifest["layers"].items()
            if periods is None or period in periods
        ]
        df = self._scan([stack[0] for stack in stacks if len(stack) == 1], manifest)
        if to_merge := [
            sorted(stack, key=self._size) for stack in stacks if len(stack) > 1
        ]:
            # From each partition's largest layer, shuffle only rows that may have another version.
            largest = self._scan([stack[-1] for stack in to_merge], manifest)
            smaller = self._scan(
                [layer for stack in to_merge for layer in stack[:-1]], manifest
            )
            matched, unmatched = split_by_keys(largest, smaller, self._keys)
            latest = dedup_keep_last(matched.unionByName(smaller), self._keys, _VERSION)
            df = df.unionByName(unmatched).unionByName(latest)
        return _drop_tombstones(df)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that cover the dates in `rows`."""
        return self.read(
            {period for (period,) in rows.select(self.period()).distinct().collect()}
        )

    def _amend(self, changes: DataFrame) -> DataFrame:
        df, layers = self._stamped(changes), {}
        if manifest := self._manifests.latest():
            df = df.select(StructType.fromJson(manifest["schema"]).names)
            layers = manifest["layers"]
        stored_changes = self._add_layer(df, "changes", layers)
        self._compact()
        return stored_changes

    def _compact(self) -> None:
        manifest = self._manifest()
        to_merge = []
        fully_compacted = []
        for period, stack in manifest["layers"].items():
            if len(stack) > self._compact_after:
                sizes = [self._size(layer) for layer in stack]
                start = len(stack) - 2
                while start and sizes[start - 1] <= _LAYER_GROWTH_FACTOR * sum(
                    sizes[start:]
                ):
                    start -= 1
                to_merge += stack[start:]
                fully_compacted += [] if start else [period]
                del stack[start:]
        if to_merge:
            df = dedup_keep_last(self._scan(to_merge, manifest), self._keys, _VERSION)
            is_obsolete_tombstone = F.col(_TOMBSTONE) & self.period().isin(
                fully_compacted
            )
            self._add_layer(
                df.filter(~is_obsolete_tombstone), "merged", manifest["layers"]
            )

    def _add_layer(
        self, rows: DataFrame, label: str, layers: dict[str, list[str]]
    ) -> DataFrame:
        version = self._manifests.count() + 1
        managed = ManagedFolder(self._folder, f"v{version:08d}-{label}")
        df = rows.withColumn(_PERIOD, self.period())
        sorted_df = (
            df.sortWithinPartitions(_PERIOD, "date") if "date" in self._keys else df
        )
        sorted_df.write.partitionBy(_PERIOD).parquet(managed.folder.path, mode="append")
        added = {
            partition.name.removeprefix(
                f"{_PERIOD}="
            ): f"{managed.folder.name}/{partition.name}"
            for partition in managed.folder.subfolders()
        }
        updated = layers | {
            name: [*layers.get(name, []), layer] for name, layer in added.items()
        }
        manifest = {"schema": rows.schema.jsonValue(), "layers": updated}
        self._manifests.add(manifest)
        self._last_in_use[managed] = version
        self._expire(
            version, {layer.split("/")[0] for s in updated.values() for layer in s}
        )
        return self._scan(list(added.values()), manifest)

    def _expire(self, version: int, active_folders: Collection[str]) -> None:
        retention = self._folder.spark.conf.get(RETENTION_SETTING, None)
        for managed, last_active_version in list(self._last_in_use.items()):
            if managed.folder.name in active_folders:
                self._last_in_use[managed] = version
            elif retention is None:
                del self._last_in_use[managed]
            elif version - last_active_version > max(int(retention), 1):
                del self._last_in_use[managed]
                managed.discard()

    def _size(self, layer: str) -> int:
        return (self._folder / layer).size()

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_VERSION, F.lit(self._manifests.count() + 1))

    def _scan(self, layers: Sequence[str], manifest: dict) -> DataFrame:
        spark = self._folder.spark
        schema = StructType.fromJson(manifest["schema"])
        if not layers:
            return spark.createDataFrame([], schema.toNullable()).limit(0)
        return spark.read.schema(schema).parquet(
            *((self._folder / name).path for name in layers)
        )

    def _manifest(self) -> dict:
        if not (manifest := self._manifests.latest()):
            raise FileNotFoundError(f"no table has been stored in {self._folder.path}")
        return manifest


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col(_TOMBSTONE)).drop(_TOMBSTONE, _VERSION)


class AppendLog:
    """An append-only table that stores each micro-batch of a single stream exactly once."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._batches = CommitLog(folder / "batches")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append `rows`, unless a restarted stream is replaying the last committed batch."""
        latest = self._batches.latest()
        if latest is None or latest["batch"] != batch_id:
            folder = ManagedFolder(self._folder, f"batch{batch_id}").folder
            rows.write.parquet(folder.path, mode="append")
            self._batches.add({"batch": batch_id, "folder": folder.name})

    def read(self) -> DataFrame:
        """Read all committed batches."""
        batches = [
            self._batches.get(index + 1) for index in range(self._batches.count())
        ]
        if not batches:
            raise FileNotFoundError(f"no table has been stored in {self._folder.path}")
        paths = [(self._folder / batch["folder"]).path for batch in batches]
        return self._folder.spark.read.parquet(*paths)


class DatePartitionedTable:
    """A date-partitioned table with dynamic partition overwrite semantics."""

    def __init__(self, folder: Folder, date_column: str):
        self._versions = VersionedFolder(folder)
        self._date_column = date_column

    def replace_dates(self, rows: DataFrame) -> None:
        """Overwrite only the date partitions present in `rows`."""
        with self._versions.publish("dates") as folder:
            rows.write.partitionBy(self._date_column).parquet(folder.path)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the latest version of each partition. `schema` also applies to an empty table."""
        spark = self._versions.root.spark
        latest_by_partition = {}
        for version in self._versions.newest_first():
            for partition in version.folder.subfolders():
                latest_by_partition.setdefault(partition.name, version.folder)
        paths_by_version = defaultdict(list)
        for partition_name, version_folder in latest_by_partition.items():
            paths_by_version[version_folder.path].append(
                (version_folder / partition_name).path
            )
        dfs = [
            spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
            for base_path, paths in paths_by_version.items()
        ]
        return reduce(
            DataFrame.unionByName, dfs, spark.createDataFrame([], schema).limit(0)
        )
