"""Shared helpers for text columns and for cutting a plan's lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.config import ensure_checkpoint_dir

#: A word: characters other than space, tab, line breaks, vertical tab and form feed.
WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 (``bytes.split`` cuts at exactly ASCII white space)."""
    return (text or "").encode("utf-8", "replace").split()


def lower_words_of(text: str | None) -> list[bytes]:
    """The words with A-Z lower-cased; other letters stay as they are."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_count(text: Column) -> Column:
    """Number of words, computed without Python; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def saved(df: DataFrame) -> DataFrame:
    """The rows, stored in the shared checkpoint folder; a lost executor costs no rework."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
