"""Ordered keyword rules that classify a category name.

Both rule lists match case-sensitive substrings, so ``CRUMBLE`` contains
``RUM`` and ``Vodka`` contains no rule text. The first rule in list order wins,
whatever the position of the words in the name. The two lists are independent:
``IMPORTED SPICED RUM`` is family ``RUM`` but label ``Imported``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Drink families: (texts that select the family, family), in rule order.
FAMILY_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("VODKA",), "VODKA"),
    (("RUM",), "RUM"),
    (("WHISKIES", "WHISKEY"), "WHISKEY"),
    (("LIQUEURS", "LIQUEUR"), "LIQUEURS"),
    (("TEQUILA",), "TEQUILA"),
    (("COCKTAILS",), "COCKTAILS"),
    (("SCHNAPPS",), "SCHNAPPS"),
)
FAMILY_FALLBACK = "MISC"

# Category labels: (keyword, label), in rule order; the label is the keyword
# with only its first letter upper-case.
LABEL_RULES: tuple[tuple[str, str], ...] = (
    ("WHISKIES", "Whiskies"),
    ("VODKA", "Vodka"),
    ("IMPORTED", "Imported"),
    ("PROOF", "Proof"),
    ("RUM", "Rum"),
    ("AMERICAN", "American"),
    ("CANADIAN", "Canadian"),
    ("FLAVORED", "Flavored"),
    ("LIQUEURS", "Liqueurs"),
    ("STRAIGHT", "Straight"),
    ("SCHNAPPS", "Schnapps"),
    ("BOURBON", "Bourbon"),
    ("BRANDIES", "Brandies"),
    ("SPICED", "Spiced"),
    ("BLENDED", "Blended"),
    ("TEQUILA", "Tequila"),
    ("GRAPE", "Grape"),
    ("ISLANDS", "Islands"),
    ("PUERTO", "Puerto"),
    ("RICO", "Rico"),
)
LABEL_FALLBACK = "Other"

LABELS: tuple[str, ...] = tuple(label for _, label in LABEL_RULES) + (LABEL_FALLBACK,)
FAMILIES: tuple[str, ...] = tuple(family for _, family in FAMILY_RULES) + (FAMILY_FALLBACK,)


def first_matching_rule(
    text: Column, rules: Sequence[tuple[Sequence[str], str]], fallback: str
) -> Column:
    """Value of the first rule whose texts occur in ``text``; ``fallback`` otherwise.

    A NULL text takes the fallback, like an empty one.
    """
    expr = None
    for needles, value in rules:
        hit = None
        for needle in needles:
            one = text.contains(needle)
            hit = one if hit is None else (hit | one)
        expr = F.when(hit, F.lit(value)) if expr is None else expr.when(hit, F.lit(value))
    return F.lit(fallback) if expr is None else expr.otherwise(F.lit(fallback))


def family_of(category: Column, rules=FAMILY_RULES, fallback: str = FAMILY_FALLBACK) -> Column:
    """Drink family of a category name."""
    return first_matching_rule(category, rules, fallback)


def label_of(category: Column, rules=LABEL_RULES, fallback: str = LABEL_FALLBACK) -> Column:
    """Category label of a category name."""
    return first_matching_rule(category, [((k,), v) for k, v in rules], fallback)
