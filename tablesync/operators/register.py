"""Hold back columns of private tables until someone has classed them.

A register names each known column as ``open`` (delivered unchanged) or
``personal`` (delivered masked).  A column that the register does not know is
withheld, so a column newly added at the source reaches no sink by default.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tablesync.operators.masking import mask_columns

DELIVERED_AS = {"open": "open", "personal": "masked", None: "withheld"}


def classed_columns(columns: list[str], table: str, register: Mapping[str, str]) -> dict[str, str]:
    """How each column is delivered: 'open', 'masked' or 'withheld'.

    The register's keys are ``table.column`` in any case.
    """
    known = {name.lower(): kind for name, kind in register.items()}
    unclear = sorted({kind for kind in known.values() if kind not in DELIVERED_AS})
    if unclear:
        raise ValueError(f"columns are 'open' or 'personal', not {unclear}")
    return {name: DELIVERED_AS[known.get(f"{table}.{name}".lower())] for name in columns}


def released(df: DataFrame, classes: Mapping[str, str]) -> DataFrame:
    """The open columns, and the personal ones masked by the unkeyed hash; none of the others is read."""
    kept = df.select([f"`{name}`" for name, kind in classes.items() if kind != "withheld"])
    return mask_columns(kept, [name for name, kind in classes.items() if kind == "masked"])
