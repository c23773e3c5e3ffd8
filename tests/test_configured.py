"""Syncs from a configuration file: bookmarks, changed rows, equal names, faulty files."""

from __future__ import annotations

import datetime as dt
import glob
import json
import tempfile
import uuid

import pytest

from tablesync.functions.hashing import murmur3
from tablesync.plans.configured import ConfigError, parse_config, sync, sync_from_file
from tests.conftest import forget_tables


def _config(root: str, **changed) -> dict:
    name = uuid.uuid4().hex[:8]
    source = lambda folder: {"format": "parquet", "location": f"{root}/{folder}", "suffix": ""}
    table = {"table": "people", "key": "id", "cursor": "updated_at"}
    return {"sources": {"open": source("open"), "private": source("private")},
            "tables": [{**table, "source": "open"},
                       {**table, "source": "private", "target": "private people", "mask": {"columns": ["phone"]}}],
            "lake": {"database": f"lake_{name}", "location": f"{root}/lake"},
            "warehouse": {"database": f"wh_{name}", "location": f"{root}/warehouse", "format": "orc",
                          "staging": f"{root}/staging"}} | changed


def _write(spark, root: str, folder: str, rows: list) -> None:
    # Made-up people and phone numbers.
    spark.createDataFrame(rows, "id long, phone string, updated_at timestamp_ntz").write.mode("overwrite").parquet(
        f"{root}/{folder}/people")


def _rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_runs_continue_from_their_bookmarks(spark):
    root, day = tempfile.mkdtemp(), lambda n: dt.datetime(2025, 1, n)
    first = [(1, " a", day(1)), (2, "", None), (3, None, day(3))]
    _write(spark, root, "open", first)
    _write(spark, root, "private", [(7, "555", day(2))])
    with open(f"{root}/sync.json", "w") as file:
        json.dump(_config(root), file)
    run = lambda: {r.table_name: (r.rows_delivered, r.bookmark)
                   for r in sync_from_file(spark, f"{root}/sync.json").collect()}
    assert run() == {"people": (3, day(3)), "private people": (1, day(2))}
    second = [(1, "new", day(5)), (2, "", None), (3, None, day(3)), (4, "d", day(4))]
    _write(spark, root, "open", second)
    assert run() == {"people": (2, day(5)), "private people": (0, day(2))}
    assert run() == {"people": (0, day(5)), "private people": (0, day(2))}
    config = parse_config(open(f"{root}/sync.json").read())
    masked = spark.createDataFrame([("555",)], "phone string").select(murmur3("phone")).first()[0]
    for sink in (config.lake, config.warehouse):
        assert _rows(sink.read(spark, "people")) == sorted(second, key=str)
        assert _rows(sink.read(spark, "private people")) == [(7, masked, day(2))]
    assert glob.glob(f"{root}/staging/*") == []
    # A session with an empty catalog finds tables and bookmarks again.
    for sink in (config.lake, config.warehouse):
        forget_tables(spark, sink)
    assert run() == {"people": (0, day(5)), "private people": (0, day(2))}
    assert _rows(config.lake.read(spark, "people")) == sorted(second, key=str)


def test_a_run_that_broke_off_is_repeated(spark):
    root, day = tempfile.mkdtemp(), lambda n: dt.datetime(2025, 1, n)
    config = _config(root)
    config["tables"] = config["tables"][:1]
    rows = [(i, "x", day(i)) for i in range(1, 9)]
    _write(spark, root, "open", rows[:4])
    held = parse_config(json.dumps(config))
    sync(spark, held)
    _write(spark, root, "open", rows[:7])

    class Down(type(held.warehouse)):
        def replace_range(self, *rest, **options):
            raise OSError("the warehouse is down")

    broken = Down(held.warehouse.database, held.warehouse.location, held.warehouse.format)
    with pytest.raises(OSError):
        sync(spark, type(held)(held.tables, held.lake, broken, held.staging))
    _write(spark, root, "open", rows)
    sync(spark, held)
    for sink in (held.lake, held.warehouse):
        assert _rows(sink.read(spark, "people")) == sorted(rows, key=str)


@pytest.mark.parametrize("change, message", [
    ({"sources": {}}, "does not define 'open'"),
    ({"warehouse": {"type": "jdbc", "database": "d", "location": "/x"}}, "cannot replace"),
    ({"lake": {"database": "d"}}, "location"),
])
def test_faulty_files_are_refused(change, message):
    with pytest.raises(ConfigError, match=message):
        parse_config(json.dumps(_config("/nowhere", **change)))


def test_doubled_targets_and_missing_secrets_are_refused():
    config = _config("/nowhere")
    config["tables"][1]["target"] = "People"
    with pytest.raises(ConfigError, match="people"):
        parse_config(json.dumps(config))
    config["tables"][1] |= {"target": "p", "mask": {"columns": ["phone"], "method": "hmac_sha256",
                                                    "key": {"env": "NO_SUCH_MADE_UP_KEY"}}}
    with pytest.raises(ConfigError, match="NO_SUCH_MADE_UP_KEY"):
        parse_config(json.dumps(config))
