"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, ref_cols, ref_rows, limit: int = 5) -> None:
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in ref_cols], (
        spark_df.columns, ref_cols)
    got = normalise(spark_df.collect())
    want = normalise(ref_rows)
    if got != want:
        extra = list((got - want).items())[:limit]
        missing = list((want - got).items())[:limit]
        raise AssertionError(
            f"rows differ: {sum((got - want).values())} extra, {sum((want - got).values())} "
            f"missing\nextra: {extra}\nmissing: {missing}")
