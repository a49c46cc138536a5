"""Streaming ingestion of CSV files from landing folders."""

from functools import partial

from pyspark.sql import DataFrame

from shelfcast.concurrency import run_concurrently
from shelfcast.operators.intake import (
    accepted_rows,
    file_receipts,
    screen_lines,
    rejected_lines,
)
from shelfcast.sources.folders import Folder
from shelfcast.sources.schemas import FEEDS
from shelfcast.sources.scratch import materialize
from shelfcast.sources.stored_tables import AppendLog
from shelfcast.sources.text_files import assign_line_ids
from shelfcast.streaming.job import StreamJob

QUARANTINE = "quarantine"
RECEIPTS = "receipts"


def csv_intake(lines: DataFrame, output: Folder) -> StreamJob:
    """Append each file's valid rows to its feed table and quarantine its invalid lines.

    `lines` is a stream of the lines table or the result of `stream_landing_lines`. Each file must
    arrive complete in one micro-batch. The job's result table contains one receipt per file.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = materialize(screen_lines(assign_line_ids(batch_df)))
        tables = {
            feed: accepted_rows(validated, feed, ["file_name", "line_id"])
            for feed in FEEDS
        }
        tables |= {
            QUARANTINE: rejected_lines(validated),
            RECEIPTS: file_receipts(validated),
        }
        append_tasks = [
            partial(AppendLog(output / name).append, df, batch_id)
            for name, df in tables.items()
        ]
        run_concurrently(output.spark, append_tasks)

    return StreamJob(lines, process_batch, output, AppendLog(output / RECEIPTS))
