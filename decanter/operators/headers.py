"""Header removal for raw sale lines.

Files are concatenated as they arrive, so header lines can sit anywhere in
the input, not only on line 1. Two rules exist:

* by prefix: drop every line that begins with ``Invoice``. This also drops
  data lines whose invoice begins ``Invoice-`` and keeps a quoted header.
* by name: drop lines whose text before the first comma is exactly
  ``Invoice/Item Number``. ``Invoice-`` invoices and quoted headers stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.sources.lines import HEADER_NAME, HEADER_PREFIX, is_header_by_name, is_header_by_prefix


def drop_headers_by_prefix(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    return lines.where(~is_header_by_prefix(F.col("value"), prefix))


def drop_headers_by_name(lines: DataFrame, name: str = HEADER_NAME) -> DataFrame:
    return lines.where(~is_header_by_name(F.col("value"), name))
