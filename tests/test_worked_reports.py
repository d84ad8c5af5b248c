"""Reports on small made-up inputs whose results are worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

from edupulse.plans import answers, pages, staff

LANDED = "file string, dt string, line string"
TOPIC = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"


def landed(file, day, *records):
    return [(file, day, json.dumps({"dn": "a", "dt": day, **r}, ensure_ascii=False)) for r in records]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def paying(tables):
    """Member 1 pays on three days, 2 on the last only, 3 never, 4 for an unknown level."""
    logs = landed("pcentermempaymoney.log", "20240306", dict(uid=1, paymoney="10", vip_id=1))
    logs += landed("pcentermempaymoney.log", "20240307", dict(uid=1, paymoney="5", vip_id=2),
                   dict(uid=1, paymoney="abc", vip_id=1), dict(uid=4, paymoney="9", vip_id=8))
    logs += landed("pcentermempaymoney.log", "20240308", dict(uid=1, paymoney="1", vip_id=1), dict(uid=2, paymoney="7", vip_id=1))
    logs += landed("member.log", "20240301", dict(uid=1, ad_id=5), dict(uid=2, ad_id=6), dict(uid=3, ad_id=5))
    logs += landed("member.log", "20240302", dict(uid=1, ad_id=6), dict(uid=4))
    logs += landed("member.log", "20240308", dict(uid=9, ad_id=5))
    catalog = landed("pcenterMemViplevel.log", "20240301", dict(vip_id=1, vip_level="gold"), dict(vip_id=2, vip_level="silver"))
    catalog += landed("baseadlog.log", "20240301", dict(adid=5, adname="five"))
    return tables(ods_log_lines=(logs, LANDED), ods_catalog_lines=(catalog, LANDED))


def quiz(tables):
    """One chapter with two points and three questions, and four answers in it."""
    catalog = []
    for file, records in {
        "QzChapter.log": [dict(chapterid=1, chapterlistid=2, courseid=3)], "QzChapterList.log": [dict(chapterlistid=2)],
        "QzPoint.log": [dict(pointid=4, chapterid=1, score="1"), dict(pointid=5, chapterid=1, score="1"), dict(pointid=6, chapterid=9, score="1")],
        "QzPointQuestion.log": [dict(pointid=4, questionid=7), dict(pointid=4, questionid=8), dict(pointid=5, questionid=7), dict(pointid=6, questionid=7)],
        "QzMajor.log": [dict(majorid=1, siteid=2, businessid=3), dict(majorid=2, siteid=2, businessid=9)],
        "QzWebsite.log": [dict(siteid=2, sitename="s")], "QzBusiness.log": [dict(businessid=3, businessname="b")],
        "QzSiteCourse.log": [dict(sitecourseid=1, courseid=3)], "QzCourse.log": [dict(courseid=3)],
        "QzCourseEduSubject.log": [dict(courseeduid=1, courseid=3)],
        "QzPaperView.log": [dict(paperviewid=1, paperid=1)], "QzPaper.log": [dict(paperid=1, totalscore="9")],
        "QzQuestion.log": [dict(questionid=7, questypeid=1, score="2")], "QzQuestionType.log": [dict(quesviewtype=1, questypeid=1)],
    }.items():
        catalog += landed(file, "20240301", *records)
    answer = dict(userid=1, paperviewid=1, chapterid=1, sitecourseid=1, questionid=7, majorid=1, istrue="1", score="2", lasttime="x")
    logs = landed("QzMemberPaperQuestion.log", "20240301", answer, {**answer, "istrue": "0", "score": "0.5", "lasttime": "y"})
    logs += landed("QzMemberPaperQuestion.log", "20240302", {**answer, "userid": 2}, {**answer, "score": "x"})
    return tables(ods_log_lines=(logs, LANDED), ods_catalog_lines=(catalog, LANDED))


def test_active_learners_and_merged_page_totals(spark, tables):
    quiz_lines = [("qz_log", 0, i, None, None, value) for i, value in enumerate([
        "1\t1\t1\t5\t1\t2024-03-01 23:59:59", "1\t1\t1\t5\t0\t2024-03-01 00:00:00", "2\t1\t1\t5\t1\t2024-03-02 00:00:00", "2\t1"])]
    page_lines = [("page", 0, i, when, None, json.dumps({"last_page_id": "0", "page_id": page, "next_page_id": "2"}))
                  for i, (when, page) in enumerate([(dt.datetime(2024, 3, 7, 12), "1"), (dt.datetime(2024, 3, 9), "1"),
                                                    (dt.datetime(2024, 3, 9), "1"), (dt.datetime(2024, 3, 9), "2"),
                                                    (dt.datetime(2024, 3, 1), "3")])]
    d = tables(quiz_topic=(quiz_lines, TOPIC), page_topic=(page_lines, TOPIC))
    assert rows_of(answers.daily_active_learners(spark, d)) == [(dt.date(2024, 3, 1), 1, 2, 1), (dt.date(2024, 3, 2), 1, 1, 1)]
    assert rows_of(pages.merge_page_totals(spark, d)) == [(1, 1, 2, 3), (2, 0, 1, 1), (3, 1, 0, 1)]


def test_staff_queries(spark, tables):
    lines = ['{"id": 1, "name": "云木", "sal": 100, "deptno": 10}', '{"id": 9000, "name": " 云木", "sal": 50.5, "deptno": 10}',
             '{"id": 3, "name": "C", "sal": null, "deptno": 20}', '{"id": 4, "name": "D", "sal": 70}', "broken"]
    d = tables(staff_lines=([(x,) for x in lines], "line string"),
               dept_lines=([('{"deptno": 10, "dname": "ten", "loc": "here"}',)], "line string"))
    ids = lambda df: [r.id for r in df.collect()]
    assert sorted(ids(staff.staff_filter_by_id(spark, d))) == [1, 3, 4]
    assert ids(staff.staff_by_name(spark, d)) == [1]
    assert rows_of(staff.staff_pay_by_dept(spark, d)) == [(10, 150.5, 75.25, 2), (20, None, None, 1), (None, 70.0, 70.0, 1)]
    assert sorted((r.id, r.dname) for r in staff.staff_with_dept(spark, d).collect()) == [(1, "ten"), (9000, "ten")]
    assert {r.id: r.rn for r in staff.staff_global_rank(spark, d).collect()} == {3: 1, 9000: 2, 4: 3, 1: 4}
    assert {r.id: r.rn for r in staff.staff_rank_in_dept(spark, d).collect()} == {9000: 1, 1: 2, 3: 1, 4: 1}
    assert {r.id: r.position for r in staff.staff_sorted(spark, d).collect()} == {4: 1, 1: 2, 9000: 3, 3: 4}
    assert rows_of(staff.staff_projection(spark, d))[0] == (1, "云木", 300.0, 200.0)
