"""Erased members leave every table and its older versions, and no later load brings them back."""

import os
import re

import pyarrow.parquet as pq
import pytest
from edupulse.operators.members import MemberSet
from edupulse.plans import answers
from edupulse.sinks.history_store import PaymentHistoryStore
from edupulse.sinks.tables import ChangeLogTable, erase_rows

GONE = [7, 12]


def names_members(folder):
    """A Parquet file under a folder that still names a member of ``GONE``, whether or not readers look at it."""
    for where, _, files in os.walk(folder):
        if "_checkpoint" in where or "erased_members" in where:
            continue
        for file in (f for f in files if f.endswith(".parquet")):
            rows = pq.ParquetFile(f"{where}/{file}").read()
            for column in {"uid", "userid"} & set(rows.column_names):
                if set(GONE) & set(rows[column].to_pylist()):
                    return f"{where}/{file}"
            if "line" in rows.column_names:
                if any(re.search(r'"(uid|userid)": ?"?(7|12)\b', line or "") for line in rows["line"].to_pylist()):
                    return f"{where}/{file}"
    return None


def test_partitions_that_held_nobody_else_become_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = "uid bigint, v string, dt string, dn string"
    rows = [(7, "a", "1", "x y:{z}%"), (7, "b", "2", None), (1, "c", "2", None), (7, "d", "3", None), (None, "e", "3", "q")]
    spark.createDataFrame(rows, schema).write.partitionBy("dt", "dn").parquet(path)
    gone = MemberSet(spark.createDataFrame([(7,), (7,), (99,)], "member bigint"))
    untouched = {f for f in os.listdir(f"{path}/dt=3/dn=q")}
    erase_rows(spark, path, schema, ("dt", "dn"), gone)
    left = spark.read.schema(schema).parquet(path)
    assert sorted(map(tuple, left.collect()), key=str) == [(1, "c", "2", None), (None, "e", "3", "q")]
    assert {f for f in os.listdir(f"{path}/dt=3/dn=q")} == untouched
    assert names_members(path) is None
    erase_rows(spark, f"{path}-missing", schema, ("dt", "dn"), gone)


def test_rows_that_stay_are_not_shuffled(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "t"), "uid bigint, dt string, dn string"
    rows = [(uid, str(day), "a") for uid in range(9) for day in range(4)]
    spark.createDataFrame(rows, schema).repartition(1).write.partitionBy("dt", "dn").parquet(path)
    monkeypatch.setattr("edupulse.sinks.tables.compact", lambda *_: pytest.fail("the rows were shuffled"))
    erase_rows(spark, path, schema, ("dt", "dn"), MemberSet(spark.createDataFrame([(7,)], "member bigint")))
    assert sorted(map(tuple, spark.read.schema(schema).parquet(path).collect())) == sorted(r for r in rows if r[0] != 7)
    assert len(list((tmp_path / "t").glob("dt=*/dn=*/*.parquet"))) == 4


def test_change_logs_and_histories_forget_members_in_all_versions(spark, tmp_path):
    gone = MemberSet(spark.createDataFrame([(7,)], "member bigint"))
    log = ChangeLogTable(spark, str(tmp_path / "log"), ["userid"], "userid bigint, n bigint", parts=3)
    for batch in range(3):
        log.write_batch(spark.createDataFrame([(7, batch), (batch, batch)], "userid bigint, n bigint"), batch)
        if batch < 2:
            log.compact()
    log.erase(gone)
    assert sorted(map(tuple, log.read().collect())) == [(0, 0), (1, 1), (2, 2)]
    store = PaymentHistoryStore(spark, str(tmp_path / "history"))
    for day in ("20240301", "20240302", "20240302"):
        store.apply_day(spark.createDataFrame([(7, "a", 1, "x"), (8, "a", 2, "x")], "uid bigint, dn string, paymoney int, vip_level string"), day)
    store.erase(gone)
    assert {r.uid for r in store.read().collect()} == {8} and store.read().count() == 2
    assert names_members(str(tmp_path)) is None
