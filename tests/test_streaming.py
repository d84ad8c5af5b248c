"""Streams equal the batch result after stops, restarts and replayed batches."""

import datetime as dt
import os

from pyspark.sql import functions as F

from edupulse.plans import answers, pages, registrations
from edupulse.plans.prediction import fit, predict
from edupulse.sinks.tables import ChangeLogTable
from edupulse.streaming import archive_app


def _split_topic(spark, sf001, name, folder, parts):
    """Cut a captured topic into files by broker time, as a capture lands them."""
    raw = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    lo, hi = raw.agg(F.min("timestamp"), F.max("timestamp")).first()
    step = (hi - lo) / parts
    paths = []
    for i in range(parts):
        start, end = lo + step * i, lo + step * (i + 1)
        chunk = raw.where((F.col("timestamp") >= start)
                          & ((F.col("timestamp") < end) if i < parts - 1 else F.lit(True)))
        path = os.path.join(folder, f"part{i}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_replayed_batch_changes_nothing(spark, tmp_path):
    table = ChangeLogTable(spark, str(tmp_path / "t"), ["k"], "k int, v int")
    table.write_batch(spark.createDataFrame([(1, 5), (2, 7)], "k int, v int"), 0)
    table.write_batch(spark.createDataFrame([(1, 6)], "k int, v int"), 1)
    before = sorted(map(tuple, table.read().collect()))
    table.write_batch(spark.createDataFrame([(1, 6)], "k int, v int"), 1)
    assert sorted(map(tuple, table.read().collect())) == before == [(1, 6), (2, 7)]


def test_prediction_on_held_out_answers_is_no_worse_than_the_overall_rate(spark, sf001):
    rows = answers.parse_quiz_records(spark, sf001).where("createtime is not null")
    train = rows.where(F.col("createtime") < "2024-03-11")
    test = rows.where(F.col("createtime") >= "2024-03-11")
    model = fit(train.select("userid", "courseid", "questionid", "is_correct"))
    scored = predict(model, test.select("userid", "courseid", "questionid", "is_correct"))
    y = F.col("is_correct").cast("double")
    brier, base = scored.select(F.avg(F.pow(F.col("p_correct") - y, 2)),
                                F.avg(F.pow(F.lit(model[2]) - y, 2))).first()
    assert brier <= base * 1.01


def test_prediction_learns_question_difficulty(spark):
    # made-up answers: even question ids are easy (9 of 10 right), odd ones hard (1 of 10)
    rows = [(u, 1, str(q), (u + q) % 10 != 0 if q % 2 == 0 else (u + q) % 10 == 0)
            for u in range(200) for q in range(20)]
    df = spark.createDataFrame(rows, "userid long, courseid long, questionid string, is_correct boolean")
    train, test = df.where("userid < 150"), df.where("userid >= 150")
    model = fit(train)
    scored = predict(model, test)
    acc = scored.select(F.avg(((F.col("p_correct") >= 0.5) == F.col("is_correct")).cast("double"))).first()[0]
    assert acc >= 0.85 > max(model[2], 1 - model[2])


def test_topic_parse_job_quarantines_rejects(spark, sf001, tmp_path):
    from edupulse.plans.topic_jobs import write_topic_parse
    out = write_topic_parse(spark, sf001, "quiz_topic", str(tmp_path))
    assert out.count() == answers.parse_quiz_records(spark, sf001).count()
    rejects = spark.read.parquet(str(tmp_path / "quarantine" / "quiz_topic"))
    raw = spark.read.parquet(os.path.join(sf001, "quiz_topic.parquet")).dropDuplicates(
        ["topic", "partition", "offset"])
    assert rejects.count() + out.count() == raw.count()


def test_compaction_keeps_the_current_rows(spark, tmp_path):
    table = ChangeLogTable(spark, str(tmp_path / "c"), ["k"], "k int, v int")
    table.write_batch(spark.createDataFrame([(1, 5), (2, 7)], "k int, v int"), 0)
    table.write_batch(spark.createDataFrame([(1, 6)], "k int, v int"), 1)
    table.compact()
    table.write_batch(spark.createDataFrame([(2, 8), (3, 1)], "k int, v int"), 2)
    assert sorted(map(tuple, table.read().collect())) == [(1, 6), (2, 8), (3, 1)]


def test_readers_list_only_batches_after_the_last_compaction(spark, tmp_path):
    path = str(tmp_path / "long")
    for batch in range(9):
        # a new object each time, as after a restart
        table = ChangeLogTable(spark, path, ["k"], "k int, v int")
        table.write_batch(spark.createDataFrame([(batch % 4, batch)], "k int, v int"), batch)
        if batch % 3 == 2:
            table.compact()
    table.write_batch(spark.createDataFrame([(0, 8)], "k int, v int"), 8)
    table.write_batch(spark.createDataFrame([(7, 9)], "k int, v int"), 9)
    current = ChangeLogTable(spark, path, ["k"], "k int, v int").read()
    assert sorted(map(tuple, current.collect())) == [(0, 8), (1, 5), (2, 6), (3, 7), (7, 9)]
    batches = {f.split("_batch=")[1].split("/")[0] for f in current.inputFiles() if "_batch=" in f}
    assert batches == {"8", "9"}


TOPIC = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"


def test_compaction_writes_only_parts_with_changed_keys(spark, tmp_path):
    table = ChangeLogTable(spark, str(tmp_path / "p"), ["k"], "k int, v int", parts=8)
    table.write_batch(spark.createDataFrame([(k, 0) for k in range(100)], "k int, v int"), 0)
    assert table.compact() == 1
    table.write_batch(spark.createDataFrame([(5, 1), (200, 1)], "k int, v int"), 1)
    assert table.compact() == 2
    assert len(os.listdir(tmp_path / "p_base" / "v00000001")) == 8
    assert 1 <= sum(f.startswith("_part=") for f in os.listdir(tmp_path / "p_base" / "v00000002")) <= 2
    assert sorted(map(tuple, table.read().collect())) == sorted(({k: 0 for k in range(100)} | {5: 1, 200: 1}).items())
    assert table.compact() == 2


def test_archived_messages_keep_their_line_breaks(spark, tables):
    values = ["plain", "two\nlines", "\\n is no break", "\\\n", "\r\n\\\\r", "", "tab\t\\"]
    at = dt.datetime(2024, 3, 1)
    folder = tables(page_topic=([("page_topic", 0, i, at, None, v) for i, v in enumerate(values)], TOPIC))
    assert sorted(r.value for r in archive_app.archive_raw_logs(spark, folder).collect()) == sorted(values)
