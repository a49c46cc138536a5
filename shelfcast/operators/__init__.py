"""DataFrame transformations for cleaning, time series, risk rules and planning reports.

The number of raw rows per SKU is unbounded, so they are only aggregated, with a map-side combine.
Per-SKU window functions run afterward on at most one row per day, so the calendar bounds their
partition size.
"""
