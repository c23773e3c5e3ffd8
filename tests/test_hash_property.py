"""The masking hash against a direct Python implementation, on generated text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tablesync.functions.hashing import murmur3

MASK = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & MASK


def _mix(h: int, k: int) -> int:
    k = _rotl((k * 0xCC9E2D51) & MASK, 15)
    k = (k * 0x1B873593) & MASK
    h = _rotl(h ^ k, 13)
    return (h * 5 + 0xE6546B64) & MASK


def spark_string_hash(value: str | None) -> int:
    """Seed-42 Murmur3 over UTF-8 bytes; trailing bytes are mixed one by one, sign-extended."""
    if value is None:
        return 42
    data = value.encode("utf-8")
    h = 42
    full = len(data) // 4 * 4
    for i in range(0, full, 4):
        h = _mix(h, int.from_bytes(data[i:i + 4], "little"))
    for b in data[full:]:
        h = _mix(h, (b | 0xFFFFFF00) if b > 127 else b)
    h ^= len(data)
    h = ((h ^ (h >> 16)) * 0x85EBCA6B) & MASK
    h = ((h ^ (h >> 13)) * 0xC2B2AE35) & MASK
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_known_values():
    assert spark_string_hash(None) == 42
    assert spark_string_hash("") == 142593372
    assert spark_string_hash("Zoë") == 1171785429
    assert spark_string_hash("李") == -856945969


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=40)), min_size=1, max_size=200))
def test_spark_hash_matches_the_definition(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.h for r in df.select("i", murmur3("v").alias("h")).collect()}
    assert got == {i: spark_string_hash(v) for i, v in enumerate(values)}
