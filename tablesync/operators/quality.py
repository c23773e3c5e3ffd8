"""Data-quality operators: profiles, key checks, integrity, variants, rules.

Every check is an aggregation that Spark combines partially before the
shuffle, so a value or key that holds a large share of the rows (a hot
clinic, an empty string) costs one partial row per task, not one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.text import canonical_code


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs, exact distinct values, min and max (as text) of every column.

    Counts, minima and maxima come from one aggregation.  Distinct counts are
    one narrow aggregation per column (the scan reads only that column), so
    rows are not copied once per column as a multi-column distinct would do.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count(_q(c)).alias(f"_n{i}"),
                 F.min(_q(c)).cast("string").alias(f"_lo{i}"),
                 F.max(_q(c)).cast("string").alias(f"_hi{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              (F.col("_rows") - F.col(f"_n{i}")).alias("null_count"),
                              F.col(f"_lo{i}").alias("min_value"),
                              F.col(f"_hi{i}").alias("max_value"))
                     for i, c in enumerate(df.columns)])
    stats = one.select(F.col("_rows").alias("row_count"), F.explode(rows).alias("p")).select(
        "p.column_name", "row_count", "p.null_count", "p.min_value", "p.max_value")
    distinct = union_all([df.agg(F.count_distinct(_q(c)).cast("long").alias("distinct_count"))
                          .select(F.lit(c).alias("column_name"), "distinct_count")
                          for c in df.columns])
    return stats.join(F.broadcast(distinct), "column_name").select(
        F.lit(table).alias("table_name"), "column_name", "row_count", "null_count",
        "distinct_count", "min_value", "max_value")


def approx_column_profile(df: DataFrame, table: str, rsd: float = 0.01,
                          exact_below: int = 1000) -> DataFrame:
    """Exact rows and NULLs, HyperLogLog distinct estimate for every column.

    One scan gives counts and sketches.  Columns whose estimate is small
    (at most twice ``exact_below``) are counted exactly in a second, narrow
    pass over only those columns, whose distinct sets are bounded by that
    estimate; so low-cardinality columns are exact.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count(_q(c)).alias(f"_n{i}"),
                 F.approx_count_distinct(_q(c), rsd).alias(f"_a{i}")]
    first = df.agg(*aggs).first()
    small = [c for i, c in enumerate(df.columns) if first[f"_a{i}"] <= 2 * exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(_q(c)).alias(c) for c in small]).first()
        exact = {c: row[c] for c in small}
    spark = df.sparkSession
    data = [(table, c, int(first["_rows"]), int(first["_rows"] - first[f"_n{i}"]),
             float(exact.get(c, first[f"_a{i}"]))) for i, c in enumerate(df.columns)]
    return spark.createDataFrame(data, "table_name string, column_name string, "
                                       "row_count bigint, null_count bigint, "
                                       "approx_distinct double")


def duplicate_keys(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, and the extra rows they add."""
    counts = df.where(_q(column).isNotNull()).groupBy(_q(column)).agg(
        F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return counts.agg(F.count(F.lit(1)).alias("duplicate_keys"),
                      F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long")
                      .alias("extra_rows")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")


def parent_keys(parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-NULL keys of a referenced table."""
    return parent.where(_q(parent_col).isNotNull()).select(_q(parent_col).alias("_k")).distinct()


def orphan_references(child: DataFrame, child_col: str, keys: DataFrame,
                      child_name: str, parent_name: str) -> DataFrame:
    """Child references that match no parent key (``keys`` from :func:`parent_keys`).

    Children are first counted per distinct value, so a hot value costs one
    row per task before the join.
    """
    refs = child.where(_q(child_col).isNotNull()).groupBy(
        _q(child_col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    flagged = refs.join(keys.withColumn("_found", F.lit(True)), "_k", "left")
    orphan = F.col("_found").isNull()
    return flagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("checked_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long")
        .alias("orphan_rows"),
        F.count(F.when(orphan, F.lit(1))).cast("long").alias("orphan_keys"),
    ).select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"), "*")


def categorical_variants(values: DataFrame) -> DataFrame:
    """Codes whose raw values differ only by case or surrounding white space.

    ``values`` has columns table_name, column_name, value.
    """
    raw = values.where(F.col("value").isNotNull()).groupBy(
        "table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return (raw.withColumn("canonical", canonical_code(F.col("value")))
            .groupBy("table_name", "column_name", "canonical")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").cast("long").alias("row_count"))
            .where(F.col("variants") >= 2))


def counts_as_rows(df: DataFrame, table: str, checks: dict[str, Column],
                   name_col: str = "check_name", with_total: bool = False) -> DataFrame:
    """One row per named condition with the number of rows meeting it (0 included)."""
    one = df.agg(F.count(F.lit(1)).alias("_total"),
                 *[F.sum(F.coalesce(cond, F.lit(False)).cast("long")).alias(f"_c{i}")
                   for i, cond in enumerate(checks.values())])
    rows = F.array(*[F.struct(F.lit(n).alias(name_col),
                              F.coalesce(F.col(f"_c{i}"), F.lit(0)).cast("long")
                              .alias("row_count"))
                     for i, n in enumerate(checks)])
    out = one.select(F.lit(table).alias("table_name"), F.explode(rows).alias("r"), "_total")
    cols = ["table_name", f"r.{name_col}", "r.row_count"]
    if with_total:
        cols.append(F.col("_total").alias("total_rows"))
    return out.select(*cols)


def schema_rows(schema: T.StructType, table: str) -> list[tuple]:
    return [(table, i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(schema.fields)]


SCHEMA_ROWS = ("table_name string, ordinal int, column_name string, data_type string, "
               "nullable boolean")


def schema_drift(old: T.StructType, new: T.StructType, masked: set[str]) -> list[tuple]:
    """(column_name, change_kind, old_type, new_type, masked) per column of either schema."""
    o = {f.name.lower(): f for f in old.fields}
    n = {f.name.lower(): f for f in new.fields}
    names = [f.name.lower() for f in new.fields] + [k for k in o if k not in n]
    out = []
    for k in names:
        of, nf = o.get(k), n.get(k)
        ot = of.dataType.simpleString() if of else None
        nt = nf.dataType.simpleString() if nf else None
        kind = ("added" if of is None else "dropped" if nf is None
                else "same" if ot == nt else "retyped")
        out.append(((nf or of).name, kind, ot, nt, k in masked))
    return out


DRIFT_ROWS = ("column_name string, change_kind string, old_type string, new_type string, "
              "masked boolean")


def contact_groups(contacts: DataFrame, key: str = "contact_id") -> DataFrame:
    """Contacts entered more than once under different ids collapse to one group.

    Rows are the same contact when all columns but the id are equal (NULL
    equal to NULL).  One row per group: the smallest id, the number of
    duplicates, and the group's shared columns.
    """
    others = [c for c in contacts.columns if c != key]
    return contacts.groupBy(*others).agg(
        F.min(key).alias(key), (F.count(F.lit(1)) - 1).cast("long").alias("duplicates"))
