"""Bounded samples."""

from __future__ import annotations

from pyspark.sql import functions as F

from decanter.llm.sampling import lowest_hashes


def test_the_lowest_hashes_are_drawn(spark):
    rows = spark.range(50_000)
    number = F.xxhash64(F.col("id").cast("string"))
    for n in (1, 30, 2_000, 60_000):
        expected = [r.id for r in rows.orderBy(number, "id").limit(n).collect()]
        assert [r.id for r in lowest_hashes(rows, "id", n).collect()] == expected
    assert lowest_hashes(rows.limit(0), "id", 5).count() == 0
