"""Replay stored rows through a streaming job to see the output it would have produced."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import to_flag
from shelfcast.sources.schemas import INGEST_SEQ
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.streaming.job import StreamJob, read_landing_stream

DELIVERIES = 3


class Replay:
    """A table partitioned into batches that are released to `stream` one at a time.

    A batch is released by renaming its folder, so the shared file system must support atomic renames.
    """

    def __init__(self, rows: DataFrame, batch_index: Column):
        scratch_dir = create_scratch_folder(rows.sparkSession)
        staging_dir = scratch_dir / "held"
        self._landing = scratch_dir / "landing"
        rows.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            staging_dir.path
        )
        if not staging_dir.subfolders():
            # An empty table still needs one batch so that the job writes its empty result.
            rows.write.parquet((staging_dir / "delivery=0").path)
        self.waiting = sorted(
            staging_dir.subfolders(), key=lambda folder: int(folder.name.split("=")[1])
        )
        self._landing.create()
        self.stream = read_landing_stream(self._landing, rows.schema)

    @classmethod
    def in_arrival_order(cls, rows: DataFrame, n_batches: int = DELIVERIES) -> "Replay":
        """Split rows into batches of roughly equal size, in ingestion order."""
        probabilities = [i / n_batches for i in range(1, n_batches)]
        bounds = rows.approxQuantile(INGEST_SEQ, probabilities, relativeError=0.01)
        return cls(
            rows,
            sum((to_flag(F.col(INGEST_SEQ) > bound) for bound in bounds), F.lit(0)),
        )

    @classmethod
    def in_whole_files(cls, lines: DataFrame, n_batches: int = DELIVERIES) -> "Replay":
        """Hash-partition lines into batches of whole files, in no particular order."""
        return cls(lines, F.pmod(F.hash("file_name"), F.lit(n_batches)))

    def release_next(self) -> None:
        """Atomically move the first batch in `waiting` to the landing folder."""
        batch_dir = self.waiting.pop(0)
        batch_dir.move_to(self._landing / batch_dir.name)


def run_replay(job: StreamJob, *replays: Replay) -> DataFrame:
    """Run `job` with a micro-batch after each release, and return its final table."""
    query = job.start()
    try:
        while pending_replays := [replay for replay in replays if replay.waiting]:
            for replay in pending_replays:
                replay.release_next()
            query.processAllAvailable()
    finally:
        query.stop()
    return job.table.read()
