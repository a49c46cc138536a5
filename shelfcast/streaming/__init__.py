"""Structured Streaming jobs that update tables as sales, stock counts and files arrive.

Late data is never dropped, because a correction may arrive months after its event date. The jobs
therefore set no watermark and minimize state within that constraint. Each can be restarted on the
same output folder without losing or duplicating rows.

Rows must arrive in `ingest_seq` order, as emitted by the loader, but micro-batch boundaries may
fall anywhere. The quality counter, stock position and CSV intake jobs accept out-of-order input.
"""
