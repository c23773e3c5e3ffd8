"""Masking functions over columns.

``murmur3`` is Spark's built-in ``hash``: 32-bit Murmur3 with seed 42 over the
value's bytes (UTF-8 for strings), where trailing bytes after the last full
4-byte word are mixed one by one as sign-extended words.  NULL hashes to 42
and the empty string to 142593372.  The value depends on the input type, so
strings must be hashed as strings and never cast first.

``hmac_sha256_hex`` is a keyed alternative for personal data: lower-case hex of
HMAC-SHA256(key, UTF-8 bytes).  It runs as an Arrow-batched pandas UDF so that
the key travels in a broadcast variable and never appears as a literal in a
query plan, an event log or an error message.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def murmur3(col: Column | str) -> Column:
    """Seed-42 Murmur3 of a column as a signed 32-bit integer; never NULL."""
    return F.hash(F.col(col) if isinstance(col, str) else col)


class KeyedHasher:
    """HMAC-SHA256 of values under one secret key, as a Spark column function.

    The key is broadcast once per session; ``repr`` never shows it.
    """

    def __init__(self, spark: SparkSession, key: bytes):
        if not key:
            raise ValueError("an HMAC key must not be empty")
        self._key = spark.sparkContext.broadcast(bytes(key))
        key_ref = self._key

        @F.pandas_udf(T.StringType())
        def _hmac_hex(values: pd.Series) -> pd.Series:
            k = key_ref.value
            return values.map(
                lambda v: None if v is None or v is pd.NA
                else hmac.new(k, str(v).encode("utf-8"), hashlib.sha256).hexdigest())

        self._udf = _hmac_hex

    def __call__(self, col: Column | str) -> Column:
        """Hex HMAC of a string column; NULL stays NULL, '' is hashed like any string."""
        c = F.col(col) if isinstance(col, str) else col
        return self._udf(c)

    def of_id(self, col: Column | str) -> Column:
        """HMAC of the decimal text of an integer id (a pseudonymous key)."""
        c = F.col(col) if isinstance(col, str) else col
        return self._udf(c.cast("string"))

    def __repr__(self) -> str:
        return "KeyedHasher(key='***')"


def hmac_sha256_hex(spark: SparkSession, key: bytes) -> KeyedHasher:
    return KeyedHasher(spark, key)
