"""Document fingerprints that add up: one wide vector for each paragraph, summed.

A fingerprint is the sum of the vectors of a text's paragraphs (its lines), each
number taken modulo 2**16. The order of the paragraphs doesn't matter, and a
changed document needs no new reading: :func:`updated` subtracts the paragraphs
that went and adds those that came.

A paragraph's vector has two parts. The first :data:`EXACT` numbers are a digest of
the whole paragraph, so different sets of paragraphs have different sums. The others
are counters: each sentence adds or subtracts one at a place that its hash
names. The squared difference of two texts' counters estimates how many sentences
only one of them has, which gives :func:`likeness`.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterable
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = 32
COUNTERS = 128


def paragraphs(text: str) -> list[str]:
    return text.split("\n")


def _bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def vector(parts: Iterable[str]) -> np.ndarray:
    """Sum of the vectors of some paragraphs."""
    exact, places = [], []
    for part in parts:
        exact.append(blake2b(_bytes(part), digest_size=2 * EXACT).digest())
        places += [xxhash.xxh3_64_intdigest(_bytes(sentence)) % (2 * COUNTERS) for sentence in part.rstrip(". \r").split(". ") if sentence]
    sums = np.frombuffer(b"".join(exact), "<u2").reshape(-1, EXACT).sum(axis=0, dtype="<u2")
    added, taken = np.bincount(places, minlength=2 * COUNTERS).astype("<u2").reshape(2, COUNTERS) if places else np.zeros((2, COUNTERS), "<u2")
    return np.concatenate((sums, added - taken))


def written(sums: np.ndarray) -> str:
    return b64encode(sums.tobytes()).decode()


def read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(b64decode(fingerprint), "<u2")


def fingerprint_of(text: str | None) -> str:
    return written(vector(paragraphs(text or "")))


def updated(fingerprint: str, removed: Iterable[str] = (), added: Iterable[str] = ()) -> str:
    """The fingerprint after some paragraphs left the text and others joined it."""
    return written(read(fingerprint) - vector(removed) + vector(added))


def fingerprint(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``rows`` with a fingerprint for each of some text columns.

    ``columns`` names the new column for each text column. A null text counts as
    empty. Equal texts have equal fingerprints, and so have texts with the same
    lines in another order.
    """
    fingerprints = F.pandas_udf(_fingerprints, "string")
    return rows.withColumns({name: fingerprints(text) for text, name in columns.items()})


def _fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(fingerprint_of)


def likeness_of(one: str | None, other: str | None) -> float | None:
    if one is None or other is None:
        return None
    if one == other:
        return 1.0
    a, b = (read(fingerprint)[EXACT:].view("<i2").astype(float) for fingerprint in (one, other))
    size = a @ a + b @ b
    return max(0.0, 1 - (a - b) @ (a - b) / size) if size else 0.0


def likeness(one: str, other: str) -> Column:
    """Estimated share of sentences that two fingerprinted texts have in common, from 0 to 1.

    It is 1 for equal fingerprints, 0 where no sentence is shared, and null if a
    fingerprint is. Texts of a few dozen sentences are compared almost exactly; for
    longer ones the error is about a tenth.
    """
    return F.pandas_udf(_likenesses, "double")(one, other)


def _likenesses(ones: pd.Series, others: pd.Series) -> pd.Series:
    return pd.Series([likeness_of(one, other) for one, other in zip(ones, others)], dtype=float)
