"""An invented sales file with edge rows, shared by the golden tests."""

from __future__ import annotations

import datetime as dt
import os

# Invented sale lines: 23 fields each, two header lines, a quoted comma and a
# doubled quote before the category, empty city, location and category, a
# keyword inside a longer word and a total above 10^7.
GOLDEN = [
    "Invoice/Item Number,date,,,,city,,location,,,,category,,,,,,,,,,,amount",
    "INV-01,01/05/2020,,,,Alden,,,,,,CANADIAN WHISKIES,,,,,,,,,,,100.50",
    "INV-02,01/20/2021,,,,Alden,,POINT (-93.5 41.5),,,,STRAIGHT BOURBON WHISKIES,,,,,,,,,,,20.25",
    'INV-03,01/21/2021,,"Shop ""A"", Inc",,Alden,,POINT (-93.75 41.25),,,,IMPORTED VODKA,,,,,,,,,,,30.00',
    "INV-04,02/01/2020,,,,Alden,,POINT (-93.5 41.5),,,,IMPORTED SPICED RUM,,,,,,,,,,,10.00",
    "INV-05,02/02/2020,,,,Alden,,POINT (-93.5 41.5),,,,WHISKEY LIQUEUR,,,,,,,,,,,-2.50",
    "Invoice/Item Number,date,,,,city,,location,,,,category,,,,,,,,,,,amount",
    "INV-06,01/09/2020,,,,ALDEN,,,,,,Imported Vodka,,,,,,,,,,,7.00",
    "INV-07,03/03/2020,,,,,,,,,,,,,,,,,,,,,1.25",
    "INV-08,12/31/2020,,,,Brook,,POINT (-91.0 42.0),,,,CRUMBLE  & CRUMBLE,,,,,,,,,,,12345678.50",
]


def write_golden(spark, folder: str) -> str:
    """Write the lines as a sale line table in ``folder`` and return it."""
    t0 = dt.datetime(2021, 2, 1, 12, 0, 0)
    rows = [(i, "drop/a.csv", i + 1, t0, v) for i, v in enumerate(GOLDEN)]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, arrived_at timestamp, value string")
    df.write.parquet(os.path.join(folder, "liquor_csv.parquet"))
    return folder


