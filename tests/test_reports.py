"""Reports across sources on small made-up rows."""

import datetime as dt
import json

from edupulse.plans import answers, pages, registrations, reports
from edupulse.sources.topics import read_topic

TOPIC = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
LANDED = "file string, dt string, line string"
AT = dt.datetime(2024, 3, 9, 12)


def messages(topic, *values):
    return [(topic, 0, i, AT, None, v) for i, v in enumerate(values)], TOPIC


def test_unusable_messages_of_every_topic(spark, tables):
    d = tables(
        quiz_topic=messages("qz", "1\t2\t3\t4\t1\t2024-03-01 10:00:00", "1\t2\t3\t4\t1\tno time", "x\t2\t3\t4\t1\tt", "1\t2", None),
        register_topic=messages("re", "1\t2\t2024-03-01 10:00:00", "1\t4\t2024-03-01 10:00:00", "1\t2\tno time\t\t", ""),
        page_topic=messages("pa", '{"page_id": "x"}', "{}", "[1]", '{"a": 1} x', None))
    got = reports.quarantine_bad_messages(spark, d).collect()
    assert sorted((r.source, r.topic, r.offset) for r in got) == [
        ("page_topic", "pa", 2), ("page_topic", "pa", 3), ("page_topic", "pa", 4),
        ("quiz_topic", "qz", 2), ("quiz_topic", "qz", 3), ("quiz_topic", "qz", 4),
        ("register_topic", "re", 1), ("register_topic", "re", 3)]


def test_unusable_and_valid_messages_are_all_messages(spark, sf001):
    bad = {r.source: r["count"] for r in reports.quarantine_bad_messages(spark, sf001).groupBy("source").count().collect()}
    for source, valid in (("quiz_topic", answers.parse_quiz_records(spark, sf001)),
                          ("register_topic", registrations.registrations(spark, sf001)),
                          ("page_topic", pages.parse_page_events(spark, sf001))):
        assert bad.get(source, 0) + valid.count() == read_topic(spark, sf001, source).count()


def test_retention_counts_each_user_once_a_day(spark, tables):
    d = tables(
        register_topic=messages("re", "1\t1\t2024-03-01 10:00:00", "1\t2\t2024-03-05 10:00:00", "2\t1\t2024-03-01 23:59:59",
                                "3\t1\t2024-03-02 00:00:00", "u\t1\t2024-03-01 10:00:00", "4\t1\tno time"),
        quiz_topic=messages("qz", *[f"{u}\t1\t1\t1\t1\t2024-03-{day} 08:00:00" for u, day in
                                    ((1, "01"), (1, "01"), (1, "04"), (2, "04"), (3, "01"), (4, "04"), (9, "04"))]))
    got = sorted(map(tuple, reports.registration_retention(spark, d).collect()))
    first = dt.date(2024, 3, 1)
    assert got == [(first, 0, 2, 1, 0.5), (first, 3, 2, 2, 1.0)]


def landed(name, *objects):
    return [(name, "20240301", json.dumps({"dn": "a", "dt": "20240301", **o})) for o in objects]


def test_wrong_questions_leave_the_book_once_answered_right(spark, tables):
    def answer(question, istrue, lasttime):
        return {"userid": 1, "questionid": question, "istrue": istrue, "lasttime": lasttime, "score": "1.5"}
    d = tables(
        ods_log_lines=(landed(
            "QzMemberPaperQuestion.log",
            answer(1, "0", "2024-03-01"), answer(1, "1", "2024-03-02"),
            answer(2, "1", "2024-03-01"), answer(2, None, "2024-03-02"),
            answer(3, "1", "2024-03-01"), answer(3, "0", "2024-03-01"),
            answer(4, "0", None), answer(4, "1", "2024-03-01"), answer(5, "0", None)), LANDED),
        ods_catalog_lines=(landed("QzQuestion.log", {"questionid": 2, "content": "c", "answer": "b", "analysis": "why",
                                                              "score": "2", "splitscore": "1"}), LANDED))
    got = sorted((r.questionid, r.answers, r.wrong, r.last_time, r.content) for r in reports.wrong_question_book(spark, d).collect())
    assert got == [(2, 2, 1, "2024-03-02", "c"), (3, 2, 1, "2024-03-01", None), (5, 1, 1, None, None)]


def test_missing_references_count_rows_not_ids(spark):
    rows = spark.createDataFrame([(1, 7, "a"), (1, 8, "a"), (2, None, "a"), (1, 7, None), (1, 7, "b")], "x long, y long, dn string")
    ids = spark.createDataFrame([(1, "a"), (1, "a"), (7, "b")], "id long, dn string")
    got = {(r.field, r.dn): (r.rows, r.missing) for r in reports.missing_references(rows, "t", {"x": ids, "y": ids}).collect()}
    assert got == {("x", "a"): (3, 1), ("y", "a"): (3, 3), ("x", None): (1, 1), ("y", None): (1, 1),
                   ("x", "b"): (1, 1), ("y", "b"): (1, 0)}
