"""The corpus queries and the pipeline over whole tables, against plain versions."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from edupulse.llm import language_id, license_scan, packing, quality, url_filter


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts(spark, odd):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]


def test_exact_notices_stand_where_their_words_do(spark, odd, texts):
    phrases = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
    want = []
    for doc_id, text in texts:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for label, phrase in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        want.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                     ",".join(sorted({label for _, label in places}))))
    got = license_scan.license_labels(spark, odd).collect()
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:6]) for r in got)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_pieces_hold_every_token_once_and_sequences_have_no_gaps(spark, odd, texts):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    ids = {d: np.array(library.encode(t, add_special_tokens=False).ids + [1], "<u4") for d, t in texts}
    counts = defaultdict(int)
    for doc_id, _ in texts:
        counts[doc_id] += 1
    pieces, sequences, held = packing.packed_documents(spark, odd).collect(), defaultdict(list), defaultdict(int)
    for p in pieces:
        assert p.doc_tokens == len(ids[p.doc_id]) or counts[p.doc_id] > 1
        if counts[p.doc_id] == 1:
            assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
        held[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert all(held[d] == len(ids[d]) for d, n in counts.items() if n == 1)
    for number, parts in sequences.items():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] == packing.WINDOW or number == max(sequences)


def test_urls_follow_the_longest_rule_that_fits(spark, odd):
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block",
             ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect()}
    for row in url_filter.page_verdicts(spark, odd).collect():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), found[1]), found[2]) if found else ("", "")
        assert (row.host, row.path) == (host, path)
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items()
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert row.rule == (max(fits)[1] if fits else None)
        assert row.verdict == max(fits)[2] if fits else row.verdict in ("allow", "block")


def test_classes_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, folder).join(docs, "doc_id").where("held_out and lang is not null")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    graded = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out and quality is not null")
    means = {r[0]: r[1] for r in graded.groupBy("quality").agg(F.avg("score")).collect()}
    assert means[1] > means[0] + 0.3


def test_pipeline_packs_what_its_stages_keep(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        kept = stage(spark, docs, odd)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert kept.columns == docs.columns, name
            kept.write.parquet(str(tmp_path / str(number)))
            before, docs = docs, spark.read.parquet(str(tmp_path / str(number)))
            assert 0 < docs.count() <= before.count()
    assert kept.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert corpus_pipeline.run(spark, odd).agg(F.sum("length")).first() == kept.agg(F.sum("length")).first()


def test_pipeline_of_no_documents_gives_no_sequences(spark, odd, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{odd}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
