"""Short fingerprints of texts that stay alike when the texts do.

A text's overlapping byte triplets are hashed to buckets and counted. The fingerprint holds
for each bucket only the quarter its count falls in among the text's own counts, so long and
short texts compare, and the length on a logarithmic scale. Changing a part of a text moves
few buckets to another quarter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from habitlens.llm.text import cuts, gram_starts, utf8

BUCKETS = 128
# Quarters of unrelated texts differ by 1.25 on average.
UNRELATED = BUCKETS * 5 // 4
_LENGTH_STEP = 4
_TABLES = np.random.default_rng(12).integers(0, BUCKETS, (3, 256), dtype=np.uint8)


def _digests(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row of bytes per document: its length, then four buckets' quarters in each byte."""
    first, n = np.concatenate([[0], ends]), max(0, len(data) - 2)
    whole = gram_starts(first, 3)[:n]
    bucket = _TABLES[0][data[:n]] ^ _TABLES[1][data[1:n + 1]] ^ _TABLES[2][data[2:n + 2]]
    doc = np.repeat(np.arange(len(ends)) * BUCKETS, np.diff(first))[:n]
    counts = np.bincount((doc + bucket)[whole], minlength=len(ends) * BUCKETS).reshape(-1, BUCKETS)
    ordered = np.sort(counts, 1)
    quarters = sum((counts > ordered[:, q * BUCKETS // 4 - 1, None]).astype(np.uint8) for q in (1, 2, 3))
    length = np.ceil(4 * np.log2(np.diff(first) + 1)).astype(np.uint8)
    return np.column_stack([length, quarters.reshape(len(ends), -1, 4) @ np.array([64, 16, 4, 1], np.uint8)])


def _fingerprints(texts: pa.Array) -> pa.Array:
    data, ends = utf8(texts)
    at, out = cuts(ends, 4 << 20), []
    for a, b in zip(at, at[1:]):
        begin = int(ends[a - 1]) if a else 0
        out += [row.tobytes().hex() for row in _digests(data[begin:ends[b - 1]], ends[a:b] - begin)]
    return pa.array(out, pa.string())


def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    both = left.notna() & right.notna()
    a, b = (np.frombuffer(bytes.fromhex("".join(side[both])), np.uint8).reshape(-1, 1 + BUCKETS // 4).astype(int) for side in (left, right))
    apart = _LENGTH_STEP * np.abs(a[:, 0] - b[:, 0])
    for shift in (0, 2, 4, 6):
        apart += np.abs((a[:, 1:] >> shift & 3) - (b[:, 1:] >> shift & 3)).sum(1)
    out = pd.Series(np.nan, left.index)
    out[both] = 1 - np.minimum(apart, UNRELATED) / UNRELATED
    return out


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column, 66 hexadecimal digits.

    Whole texts count, whatever their length. Equal texts have equal fingerprints; NULL
    counts as empty text, and texts of less than three bytes differ by length alone.
    """
    return F.arrow_udf(_fingerprints, "string")((F.col(text) if isinstance(text, str) else text).cast("string"))


def likeness(left: Column | str, right: Column | str) -> Column:
    """How alike two fingerprints are: 1 for the same, 0 for no more than unrelated texts. NULL if one is NULL."""
    return F.pandas_udf(_likeness, "double")(left, right)
