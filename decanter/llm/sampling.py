"""Samples whose size is bounded in every task, however large the table is."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowest_hashes(rows: DataFrame, key: str, n: int, total: int | None = None) -> DataFrame:
    """The ``n`` rows whose key has the lowest hash, or all if there are fewer.

    ``total`` is the number of rows, counted here if it isn't known. Only rows below
    a limit that about ``n`` of them pass are sorted, so no task sees more than that,
    while sorting all rows would bring ``n`` from every partition together. The same
    rows are drawn on every run.
    """
    total = rows.count() if total is None else total
    # Six standard deviations more than wanted.
    share = (n + 6 * sqrt(n) + 20) / max(total, 1)
    number = F.xxhash64(F.col(key).cast("string"))
    below = rows if share >= 1 else rows.where(number < int((share - 0.5) * (1 << 64)))
    return below.orderBy(number, key).limit(n)
