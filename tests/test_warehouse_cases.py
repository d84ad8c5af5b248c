"""Hand-made cases for the warehouse jobs: partition reloads, lookup upserts, dimension
joins, the answer fact's fan-out, the member wide table and the raw archive."""

import datetime as dt
import json
import collections
import os

from edupulse import schemas as S
from edupulse.plans import loads, pages

LANDED = "file string, dt string, line string"
TOPIC = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"


def _line(**fields):
    return json.dumps(fields, ensure_ascii=False)


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet"))


def test_reloading_a_day_replaces_only_that_day(spark, tmp_path):
    landing, wh = str(tmp_path / "landing"), str(tmp_path / "wh")
    day1 = [("QzBusiness.log", "20240301", _line(businessid=1, dt="20240301", dn="a"))]
    day2 = [("QzBusiness.log", "20240302", _line(businessid=2, dt="20240302", dn="a"))]
    _write(spark, landing, "ods_catalog_lines", day1 + day2, LANDED)
    loads.run_detail_load(spark, landing, S.QZ_BUSINESS, wh)
    again = [("QzBusiness.log", "20240302", _line(businessid=3, dt="20240302", dn="a"))]
    _write(spark, landing, "ods_catalog_lines", again, LANDED)
    got = loads.run_detail_load(spark, landing, S.QZ_BUSINESS, wh)
    assert sorted((r.businessid, r.dt) for r in got.collect()) == [(1, "20240301"), (3, "20240302")]


def test_lookup_upsert_keeps_earlier_keys_and_reruns_change_nothing(spark, tmp_path):
    landing, wh = str(tmp_path / "landing"), str(tmp_path / "wh")
    _write(spark, landing, "ods_catalog_lines",
           [("baseadlog.log", "20240301", _line(adid=1, adname="one", dn="a"))], LANDED)
    loads.run_lookup_load(spark, landing, S.AD, wh)
    _write(spark, landing, "ods_catalog_lines",
           [("baseadlog.log", "20240302", _line(adid=2, adname="two", dn="a"))], LANDED)
    loads.run_lookup_load(spark, landing, S.AD, wh)
    got = loads.run_lookup_load(spark, landing, S.AD, wh)
    assert sorted(map(tuple, got.collect())) == [(1, "one", "a"), (2, "two", "a")]


def _catalog(spark, folder, files):
    rows = [(f, "20240301", _line(**rec, dt="20240301")) for f, recs in files.items() for rec in recs]
    _write(spark, folder, "ods_catalog_lines", rows, LANDED)
    return folder


def test_page_totals_report_the_smallest_neighbour_pair(spark, tables):
    def msg(i, last, page, nxt):
        return ("page_topic", 0, i, dt.datetime(2024, 3, 1), None,
                json.dumps({"last_page_id": last, "page_id": page, "next_page_id": nxt}))
    d = tables(page_topic=([msg(1, "4", "2", "5"), msg(2, "1", "2", "3"), msg(3, "1", "x", "3")], TOPIC))
    assert [tuple(r) for r in pages.page_totals(spark, d).collect()] == [(2, 1, 3, 2)]


def test_first_and_returning_payers_of_a_day(spark, tables):
    from edupulse.plans import payments

    def line(name, **fields):
        return name, fields["dt"], json.dumps(fields)

    paid = [(1, "20240305", "5"), (1, "20240307", "2"), (1, "20240307", "1"), (2, "20240307", "4"), (2, "20240308", "9"),
            (3, "20240305", "7"), (4, "20240301", "bad"), (4, "20240307", "bad")]
    d = tables(
        ods_log_lines=([line("pcentermempaymoney.log", uid=u, paymoney=m, siteid=1, vip_id=1, dt=day, dn="a")
                        for u, day, m in paid], "file string, dt string, line string"),
        ods_catalog_lines=([line("pcenterMemViplevel.log", vip_id=1, vip_level="gold", dt="20240301", dn="a")],
                           "file string, dt string, line string"))
    first = payments.first_time_payers(spark, d, "20240307").collect()
    assert [(r.uid, float(r.paymoney)) for r in first] == [(2, 4.0)]
    again = sorted((r.uid, float(r.paid_before), float(r.paid_today), float(r.total))
                   for r in payments.returning_payers(spark, d, "20240307").collect())
    assert again == [(1, 5.0, 3.0, 8.0), (4, 0.0, 0.0, 0.0)]
