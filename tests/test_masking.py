"""Masking semantics: fixed hash values, in-place replacement, keyed masking."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from tablesync.functions.hashing import KeyedHasher, murmur3
from tablesync.operators.masking import MissingColumnError, mask_columns, replace_columns
from tablesync.specs import Credentials, Source

# Known values of the seed-42 Murmur3 string hash.
FIXED = [(None, 42), ("", 142593372), ("a", 1485273170), ("ab", -97053317),
         ("abc", 1322437556), ("abcd", -396302900), ("Smith", 1628584033),
         ("smith", 205943676), ("Smith ", -1585362189), ("Zoë", 1171785429),
         ("é", 2119106806), ("李", -856945969), ("Customer#000000000", -112550077),
         ("+12025550100", -11383841), ("2025550100", -222853571)]


def test_fixed_hash_values(spark):
    df = spark.createDataFrame([(v,) for v, _ in FIXED], "v string")
    got = [r[0] for r in df.select(murmur3("v")).collect()]
    assert got == [h for _, h in FIXED]


def test_hash_depends_on_type(spark):
    row = spark.sql("SELECT hash(2025550100) AS i, hash(CAST(2025550100 AS BIGINT)) AS b, "
                    "hash(CAST(2025550100 AS DECIMAL(20,0))) AS d").first()
    assert (row.i, row.b, row.d) == (-936534415, -505558613, 535513088)


def test_mask_keeps_everything_else(spark):
    # Made-up contact rows for the test, including NULL and empty phones and a repeat.
    rows = [(1, "Smith", None, "a@x.test"), (2, "", "abc", None), (2, "", "abc", None)]
    df = spark.createDataFrame(rows, "id long, mobile string, telephone string, email string")
    out = mask_columns(df, ["mobile", "telephone"])
    assert out.columns == df.columns
    assert dict(out.dtypes)["mobile"] == "int" and dict(out.dtypes)["telephone"] == "int"
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, 1628584033, 42, "a@x.test"), (2, 142593372, 1322437556, None),
                   (2, 142593372, 1322437556, None)]


def test_replace_is_case_insensitive_and_keeps_caller_spelling(spark):
    df = spark.createDataFrame([(1, "Ann")], "id long, LastName string")
    out = replace_columns(df, {"lastname": murmur3})
    assert out.columns == ["id", "lastname"]


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([(1, "Ann")], "id long, name string")
    with pytest.raises(MissingColumnError):
        replace_columns(df, {"nope": murmur3})


def test_masking_twice_changes_the_value(spark):
    df = spark.createDataFrame([("Smith",)], "v string")
    once = mask_columns(df, ["v"])
    twice = mask_columns(once, ["v"])
    assert once.first()[0] == 1628584033
    assert twice.first()[0] != once.first()[0]


def test_hmac_matches_python_and_keeps_nulls(spark):
    key = b"made-up key for the test"
    values = ["0712345678", "", "Zoë", None, "0712345678"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    hasher = KeyedHasher(spark, key)
    got = {r.i: r.m for r in df.select("i", hasher("v").alias("m")).collect()}
    for i, v in enumerate(values):
        want = None if v is None else hmac.new(key, v.encode(), hashlib.sha256).hexdigest()
        assert got[i] == want
    assert got[0] == got[4]


def test_key_never_in_plan_or_repr(spark, capsys):
    key = b"k3y-made-up-for-this-test"
    hasher = KeyedHasher(spark, key)
    df = spark.createDataFrame([("x",)], "v string").select(hasher("v"))
    df.explain(mode="extended")
    shown = capsys.readouterr().out
    assert key.decode() not in shown and key.hex() not in shown
    assert key.decode() not in repr(hasher)


def test_credentials_are_never_shown():
    # Made-up credentials for the test.
    cred = Credentials("svc", "s3cret-made-up")
    src = Source.jdbc("general", "jdbc:derby:memory:x", cred)
    assert "s3cret-made-up" not in repr(cred)
    assert "s3cret-made-up" not in repr(src)
    with pytest.raises(TypeError):
        Credentials("svc", ("tuple",))
