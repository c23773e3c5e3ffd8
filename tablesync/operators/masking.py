"""Replace columns in place and mask personal columns.

Masking is one projection: every other column, the row count and the column
order are kept, and each named column is replaced exactly once (masking twice
would change the value again).  Names match case-insensitively and the output
keeps the caller's spelling; a name that does not exist is an error before any
row is read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.hashing import KeyedHasher, murmur3
from tablesync.specs import MaskPolicy


class MissingColumnError(ValueError):
    """A column named for replacement or masking is not in the table."""


def resolve_columns(df: DataFrame, names) -> dict[str, str]:
    """Map each requested name to the table's own column name (case-insensitive)."""
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    missing = [n for n in names if n.lower() not in by_lower]
    if missing:
        raise MissingColumnError(
            f"[UNRESOLVED_COLUMN] columns {missing} not found among {list(by_lower.values())}")
    return {n: by_lower[n.lower()] for n in names}


def replace_columns(df: DataFrame,
                    replacements: Mapping[str, Callable[[Column], Column] | Column]) -> DataFrame:
    """Replace named columns with computed values, in place.

    A replacement is either a Column or a function of the existing column.
    All replacements are applied in a single projection, so each sees the
    original values.
    """
    resolved = resolve_columns(df, list(replacements))
    exprs = {}
    for name, repl in replacements.items():
        exprs[name] = repl(F.col("`" + resolved[name].replace("`", "``") + "`")) if callable(repl) else repl
    # Drop the source spelling first so the output takes the caller's spelling.
    out = []
    replaced = {resolved[n].lower(): n for n in replacements}
    for f in df.schema.fields:
        caller = replaced.get(f.name.lower())
        out.append(exprs[caller].alias(caller) if caller is not None else F.col("`" + f.name.replace("`", "``") + "`"))
    return df.select(*out)


def mask_columns(df: DataFrame, columns, method: str = "hash", key: bytes | None = None,
                 spark: SparkSession | None = None) -> DataFrame:
    """Mask each named column separately with the given method."""
    if method == "hash":
        return replace_columns(df, {c: murmur3 for c in columns})
    if method == "hmac_sha256":
        hasher = KeyedHasher(spark or df.sparkSession, key)
        return replace_columns(df, {c: (lambda col: hasher(col.cast("string"))) for c in columns})
    raise ValueError(f"unknown masking method {method!r}")


def apply_policy(df: DataFrame, policy: MaskPolicy | None) -> DataFrame:
    if policy is None:
        return df
    return mask_columns(df, policy.columns, policy.method, policy.key)


def mask_with(df: DataFrame, columns, hasher: KeyedHasher) -> DataFrame:
    """Mask with an existing keyed hasher (one broadcast key for many tables)."""
    return replace_columns(df, {c: (lambda col: hasher(col.cast("string"))) for c in columns})
