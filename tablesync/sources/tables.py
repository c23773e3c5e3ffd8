"""Read whole source tables, optionally split into parallel id ranges.

A JDBC read without partition options is a single task that pulls the whole
table through one connection; that is the main scaling problem of a naive
replication job.  :func:`read_table` turns a :class:`RangeSplit` into Spark's
``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` options, or
into one ``predicates`` entry per range when explicit (balanced) split points
are given.  File sources are already split by Spark into byte ranges and ignore
a split, but :func:`read_ranges` reads any source range by range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.ordered import quantile_bounds
from tablesync.specs import RangeSplit, Source


class SourceError(RuntimeError):
    """A source read failed.  The message never contains the password."""


def quote_identifier(name: str, quote: str = '"') -> str:
    """Quote a possibly qualified name (``schema.table``) part by part.

    Names with spaces or hyphens are legal in many databases but are syntax
    errors unquoted.  ``quote`` is ``"`` for ANSI databases and a backtick for
    MySQL and Spark.
    """
    close = quote
    parts = name.split(".")
    return ".".join(f"{quote}{p.replace(close, close * 2)}{close}" for p in parts)


def _scrub(message: str, secrets: list[str]) -> str:
    for s in secrets:
        if s:
            message = message.replace(s, "***")
    return message


def _jdbc_quote(source: Source) -> str:
    url = source.options.get("url", "")
    return "`" if url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'


def _jdbc_reader(spark: SparkSession, source: Source):
    reader = spark.read.format("jdbc").options(**source.options)
    reader = reader.option("preferTimestampNTZ", source.options.get("preferTimestampNTZ", "true"))
    if source.credentials is not None:
        reader = reader.option("user", source.credentials.user).option(
            "password", source.credentials.password)
    return reader


def jdbc_bounds(spark: SparkSession, source: Source, table: str, column: str) -> tuple:
    """Ask the database for min and max of ``column``; only one row comes back."""
    q = _jdbc_quote(source)
    query = (f"SELECT MIN({quote_identifier(column, q)}) AS lo, "
             f"MAX({quote_identifier(column, q)}) AS hi FROM {quote_identifier(table, q)}")
    row = _jdbc_reader(spark, source).option("query", query).load().first()
    return row[0], row[1]


def newest_value(spark: SparkSession, source: Source, table: str, column: str):
    """The largest value of ``column`` that the source shows now; a database works it out itself."""
    if source.format == "jdbc":
        return jdbc_bounds(spark, source, table, column)[1]
    return read_table(spark, source, table).agg(F.max(column)).first()[0]


def range_predicates(column: str, bounds: tuple[int, ...], quote: str = '"') -> list[str]:
    """One WHERE clause per range; NULL keys go to the first range.

    ``bounds`` are increasing inner split points b1 < ... < bk, giving k + 1
    ranges: (-inf, b1), [b1, b2), ..., [bk, +inf).
    """
    c = quote_identifier(column, quote)
    if not bounds:
        return ["1 = 1"]
    preds = [f"{c} < {bounds[0]} OR {c} IS NULL"]
    preds += [f"{c} >= {lo} AND {c} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    preds.append(f"{c} >= {bounds[-1]}")
    return preds


def read_table(spark: SparkSession, source: Source, table: str,
               split: RangeSplit | None = None) -> DataFrame:
    """Read every row and column of ``table`` from ``source``.

    Schemas are discovered from the source on each call.  For JDBC, ``split``
    makes the read parallel; the result is the same rows for any split.
    """
    try:
        if source.format == "jdbc":
            return _read_jdbc(spark, source, table, split)
        path = f"{source.location}/{table}{source.suffix}"
        return spark.read.format(source.format).options(**source.options).load(path)
    except Exception as exc:  # re-raised without the original text, which may hold secrets
        raise SourceError(
            f"reading table {table!r} from source {source.name!r} failed: "
            f"{_scrub(str(exc), source.secrets())}") from None


def _read_jdbc(spark: SparkSession, source: Source, table: str,
               split: RangeSplit | None) -> DataFrame:
    q = _jdbc_quote(source)
    dbtable = quote_identifier(table, q)
    if split is None:
        return _jdbc_reader(spark, source).option("dbtable", dbtable).load()
    if split.bounds is not None:
        props = dict(source.options)
        if source.credentials is not None:
            props.update(user=source.credentials.user, password=source.credentials.password)
        props.setdefault("preferTimestampNTZ", "true")
        url = props.pop("url")
        return spark.read.jdbc(url, dbtable, predicates=range_predicates(
            split.column, split.bounds, q), properties=props)
    lo, hi = jdbc_bounds(spark, source, table, split.column)
    reader = _jdbc_reader(spark, source).option("dbtable", dbtable)
    if lo is None:
        return reader.load()
    return (reader.option("partitionColumn", split.column)
            .option("lowerBound", str(lo)).option("upperBound", str(hi))
            .option("numPartitions", str(max(1, split.num_partitions))).load())


def read_ranges(spark: SparkSession, source: Source, table: str, split: RangeSplit) -> DataFrame:
    """All rows, read as the half-open ranges between ``split.bounds``, each by its own condition.

    The first range has no lower and the last no upper bound, and rows without
    a key belong to the first, so each row is read exactly once.
    """
    if source.format == "jdbc":
        return read_table(spark, source, table, split)
    whole = read_table(spark, source, table)
    ranges = [whole.where(condition) for condition in range_predicates(split.column, split.bounds or (), "`")]
    return reduce(DataFrame.unionAll, ranges)


def read_tables(spark: SparkSession, source: Source, tables: list[str]) -> dict[str, DataFrame]:
    return {t: read_table(spark, source, t) for t in tables}


def balanced_split(spark: SparkSession, source: Source, table: str, column: str,
                   num_partitions: int) -> RangeSplit:
    """Split points on ``column`` giving ranges of about equal row counts.

    Only the key column is read (in parallel, evenly strided for JDBC), and a
    quantile sketch picks the points, so gaps and dense stretches of ids do
    not leave some read tasks with most of the rows.  The result feeds
    :func:`read_table` as one predicate per range.
    """
    keys = read_table(spark, source, table, RangeSplit(column, num_partitions)).select(column)
    bounds = quantile_bounds(keys, column, num_partitions)
    return RangeSplit(column, len(bounds) + 1, tuple(int(b) for b in bounds))
