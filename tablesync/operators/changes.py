"""Change-log (CDC) processing for the appointments table.

The log has one entry per change, identified by its log position ``lsn``;
replayed entries are exact copies with the same ``lsn``.  The latest change
of a key is the one with the largest ``lsn``, never the latest ``commit_ts``:
commits can arrive late with an older time.

All per-key steps are aggregations (``max_by``) or joins on the key, so they
shuffle once and combine partially before the shuffle; no key can pull the
whole log into one task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.operators.ordered import numbered_within, prior_max
from tablesync.functions.timeutil import literal, whole_seconds_between

VALID_OPS = ("I", "U", "D")
# Columns the change carries for the target row (its row image after the change).
IMAGE_COLUMNS = ("patient_id", "clinic_id", "practitioner_id", "scheduled_at", "status", "fee")
MERGED_COLUMNS = ("appointment_id",) + IMAGE_COLUMNS + ("updated_at",)


def verdict(op: Column, key: Column, commit_ts: Column) -> Column:
    """'bad_op', 'null_key', 'null_commit_ts' or 'valid', first failing rule wins."""
    return (F.when(~F.coalesce(op.isin(*VALID_OPS), F.lit(False)), F.lit("bad_op"))
            .when(key.isNull(), F.lit("null_key"))
            .when(commit_ts.isNull(), F.lit("null_commit_ts"))
            .otherwise(F.lit("valid")))


def validate_log(log: DataFrame) -> DataFrame:
    """One row per distinct lsn: every log column, ``copies`` and ``verdict``."""
    others = [c for c in log.columns if c != "lsn"]
    entries = log.groupBy("lsn").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.any_value(F.col(c)).alias(c) for c in others])
    return entries.select("lsn", *others, "copies",
                          verdict(F.col("op"), F.col("appointment_id"),
                                  F.col("commit_ts")).alias("verdict"))


def valid_changes(log: DataFrame) -> DataFrame:
    """Distinct valid entries (one per lsn), without the bookkeeping columns."""
    v = validate_log(log)
    return v.where(F.col("verdict") == "valid").drop("copies", "verdict")


def valid_rows(log: DataFrame) -> DataFrame:
    """Valid log rows with replayed copies still in (a filter, no shuffle).

    Copies are identical, so per-key results that pick one entry by lsn are
    the same as over distinct entries, without a shuffle on lsn first.
    """
    return log.where(verdict(F.col("op"), F.col("appointment_id"), F.col("commit_ts")) == "valid")


def latest_changes(valid: DataFrame) -> DataFrame:
    """The valid change with the largest lsn, per appointment_id."""
    cols = [c for c in valid.columns if c != "appointment_id"]
    latest = valid.groupBy("appointment_id").agg(
        F.max_by(F.struct(*cols), F.col("lsn")).alias("c"))
    return latest.select("appointment_id", *[F.col(f"c.{c}").alias(c) for c in cols])


def merge_changes(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply each key's latest change to the snapshot (upsert, delete).

    No change: the snapshot row as it is.  'D': no row.  'I' or 'U': the
    change's row image, with ``updated_at`` set to its ``commit_ts``.
    """
    snap = snapshot.select(*MERGED_COLUMNS)
    ch = latest.select("appointment_id", F.col("op").alias("_op"),
                       F.col("commit_ts").alias("_ts"),
                       *[F.col(c).alias(f"_c_{c}") for c in IMAGE_COLUMNS])
    j = snap.join(ch, "appointment_id", "full_outer")
    changed = F.col("_op").isNotNull()
    out = [F.col("appointment_id")]
    out += [F.when(changed, F.col(f"_c_{c}")).otherwise(F.col(c)).alias(c) for c in IMAGE_COLUMNS]
    out.append(F.when(changed, F.col("_ts")).otherwise(F.col("updated_at")).alias("updated_at"))
    return j.where(~changed | (F.col("_op") != "D")).select(*out)


def merge_log(snapshot: DataFrame, log: DataFrame, as_of=None) -> DataFrame:
    """Snapshot merged with the valid log, optionally only changes committed by ``as_of``."""
    valid = valid_rows(log)
    if as_of is not None:
        valid = valid.where(F.col("commit_ts") <= literal(as_of))
    return merge_changes(snapshot, latest_changes(valid))


def differences(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """(appointment_id, change_kind) for what merging the latest changes would alter.

    Only changed appointments can differ, so the snapshot is joined to them
    once.  NULL equals NULL; a change that rewrites the same values is no update.
    """
    old = snapshot.select("appointment_id", F.lit(True).alias("_held"),
                          *[F.col(c).alias(f"_o_{c}") for c in IMAGE_COLUMNS])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in IMAGE_COLUMNS])
    kind = (F.when(F.col("op") == "D", F.when(F.col("_held"), F.lit("deleted")))
            .when(F.col("_held").isNull(), F.lit("inserted"))
            .when(~same, F.lit("updated")))
    return (latest.join(old, "appointment_id", "left")
            .select("appointment_id", kind.alias("change_kind"))
            .where(F.col("change_kind").isNotNull()).distinct())


def status_history(valid: DataFrame) -> DataFrame:
    """Versions of each appointment in lsn order with validity intervals.

    Versions are numbered within lsn range buckets of each appointment, so an
    appointment with a very long history is not sorted in a single task.
    """
    distinct = valid.dropDuplicates(["lsn"])
    numbered = numbered_within(distinct, "appointment_id", "lsn", "commit_ts")
    return numbered.select(
        "appointment_id", F.col("_rank").alias("version_no"), "lsn", "status",
        (F.col("op") == "D").alias("is_deleted"),
        F.col("commit_ts").alias("valid_from"),
        F.col("_next").alias("valid_to"))


def late_changes(valid: DataFrame, buckets: int | None = None) -> DataFrame:
    """Valid changes that committed before some change with a smaller lsn.

    These are the entries a bookmark on commit time would skip.
    """
    withmax = prior_max(valid.select("lsn", "appointment_id", "commit_ts"),
                        "lsn", "commit_ts", "prior_max", buckets)
    return (withmax.where(F.col("commit_ts") < F.col("prior_max"))
            .select("lsn", "appointment_id", "commit_ts",
                    whole_seconds_between(F.col("commit_ts"), F.col("prior_max"))
                    .alias("lateness_seconds")))
