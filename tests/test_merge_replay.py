"""Change-log merge against a sequential replay of the log, on made-up logs."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
import uuid

from tablesync.operators import changes as ch

SNAP_SCHEMA = ("appointment_id long, patient_id long, clinic_id long, practitioner_id long, "
               "scheduled_at timestamp_ntz, status string, fee decimal(10,2), "
               "updated_at timestamp_ntz")
LOG_SCHEMA = ("lsn long, op string, appointment_id long, commit_ts timestamp_ntz, "
              "patient_id long, clinic_id long, practitioner_id long, "
              "scheduled_at timestamp_ntz, status string, fee decimal(10,2)")


def _made_up(seed):
    # Made-up snapshot and change log for the test: replays, deletes, bad codes,
    # missing keys and commit times, late commits, changes to unknown ids.
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    snap = [(i, 100 + i, 1000 + i % 3, None, base, "booked", None, base) for i in range(20)]
    log = []
    for lsn in range(1, 120):
        key = rnd.choice(list(range(25)) + [None] * 2)
        op = rnd.choice(["I", "U", "U", "D", "u", "X", None])
        ts = None if rnd.random() < 0.05 else base + dt.timedelta(hours=lsn - rnd.randint(0, 30))
        status = rnd.choice(["booked", "completed", "Completed ", None])
        row = (lsn, op, key, ts, rnd.randint(1, 5), 1000 + rnd.randint(0, 2), None,
               base + dt.timedelta(days=lsn), None if op == "D" else status, None)
        log.append(row)
        if rnd.random() < 0.1:
            log.append(row)
    rnd.shuffle(log)
    return snap, log


def _replay(snap, log):
    table = {r[0]: r for r in snap}
    for e in sorted({r[0]: r for r in log}.values()):
        lsn, op, key, ts = e[0], e[1], e[2], e[3]
        if op not in ("I", "U", "D") or key is None or ts is None:
            continue
        if op == "D":
            table.pop(key, None)
        else:
            table[key] = (key, e[4], e[5], e[6], e[7], e[8], e[9], ts)
    return sorted(table.values())


def test_batch_merge_equals_sequential_replay(spark):
    for seed in range(3):
        snap, log = _made_up(seed)
        got = ch.merge_log(spark.createDataFrame(snap, SNAP_SCHEMA),
                           spark.createDataFrame(log, LOG_SCHEMA))
        assert sorted(tuple(r) for r in got.collect()) == _replay(snap, log)
