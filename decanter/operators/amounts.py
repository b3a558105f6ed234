"""Sale amounts that don't agree with unit price times bottles."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Context, Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.functions import values as V

# A product of two numbers of this width is exact.
FACTOR = "decimal(18,6)"
FITS = r"^-?0*[0-9]{1,12}(\.[0-9]{1,6}0*)?\z"
TOLERANCE = "0.01"


def may_differ(price: Column, bottles: Column, amount: Column) -> Column:
    """Whether an amount is further than the tolerance from price times bottles, or too long to tell here."""
    fits = price.rlike(FITS) & bottles.rlike(FITS) & amount.rlike(FITS)
    excess = amount.try_cast(FACTOR) - price.try_cast(FACTOR) * bottles.try_cast(FACTOR)
    return ~fits | (F.abs(excess) > F.lit(TOLERANCE).cast("decimal(3,2)"))


def _exact_excess(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        rows = []
        for line, invoice, city, price, bottles, amount in part.itertuples(index=False):
            exact = Context(prec=len(price) + len(bottles) + len(amount) + 2)
            expected = exact.multiply(Decimal(price), Decimal(bottles))
            excess = exact.subtract(Decimal(amount), expected)
            if abs(excess) > Decimal(TOLERANCE):
                rows.append((line, invoice, city, float(amount), float(expected), float(excess)))
        yield pd.DataFrame(rows, columns=["line_id", "invoice", "city", "sale_amount", "expected", "excess"])


def amount_mismatches(sales: DataFrame) -> DataFrame:
    """Lines whose amount differs from unit price times bottles by more than 0.01.

    ``sales`` has line_id, invoice, city and the texts unit_price, bottles and
    sale_amount; lines where one of these is no plain decimal are left out. Numbers
    of any length are compared exactly: built-in decimals find the few lines in
    question, and only those are worked out with decimals of any width.
    """
    numbers = [F.col(name) for name in ("unit_price", "bottles", "sale_amount")]
    plain = sales.where(V.is_plain_decimal(numbers[0]) & V.is_plain_decimal(numbers[1]) & V.is_plain_decimal(numbers[2]))
    found = plain.where(may_differ(*numbers)).select("line_id", "invoice", "city", *numbers)
    return found.mapInPandas(_exact_excess, "line_id long, invoice string, city string, sale_amount double, expected double, excess double")
