"""Source reads: JDBC failures never echo credentials; file sources read whole tables."""

from __future__ import annotations

import pytest

from tablesync.sources.tables import SourceError, quote_identifier, read_table
from tablesync.specs import Credentials, RangeSplit, Source


def test_jdbc_failure_hides_password(spark):
    # Made-up credentials and an address no driver accepts; nothing is contacted.
    secret = "pw-made-up-7781"
    src = Source.jdbc("general", f"jdbc:nosuchdb://localhost/x?password={secret}",
                      Credentials("svc", secret))
    with pytest.raises(SourceError) as err:
        read_table(spark, src, "private-table")
    assert secret not in str(err.value)
    assert "private-table" in str(err.value)


def test_identifiers_are_quoted_per_part():
    assert quote_identifier("prefix.private-table 2") == '"prefix"."private-table 2"'
    assert quote_identifier('we"ird', "`") == '`we"ird`'


def test_split_is_ignored_for_file_sources(spark, small_dir):
    src = Source.files("general", small_dir)
    plain = read_table(spark, src, "appointments")
    split = read_table(spark, src, "appointments", RangeSplit("appointment_id", 4))
    assert sorted(plain.collect()) == sorted(split.collect())


def test_balanced_split_points(spark, mid_dir):
    from pyspark.sql import functions as F

    from tablesync.operators.ordered import bucket_of
    from tablesync.sources.tables import balanced_split
    src = Source.files("general", mid_dir)
    split = balanced_split(spark, src, "appointments", "appointment_id", 8)
    assert list(split.bounds) == sorted(split.bounds) and split.num_partitions == 8
    df = read_table(spark, src, "appointments")
    counts = [r[1] for r in df.groupBy(bucket_of("appointment_id", list(split.bounds)))
              .agg(F.count(F.lit(1))).collect()]
    assert max(counts) <= 1.1 * df.count() / 8
