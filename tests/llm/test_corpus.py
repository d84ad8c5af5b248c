"""Corpus operators against plain versions on small made-up texts, with odd rows among them."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from edupulse.llm import (bpe, fingerprints, language_id, license_scan, near_duplicates, packing, pretokens,
                          quality, url_filter)
from edupulse.llm.blocks import spread_rows
from edupulse.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, score string, block int, n_chars int"


def sentence(rng, words, count):
    return " ".join(rng.choice(words) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(3000)] + ["Él", "größer", "née"]
    plain = [sentence(rng, words, rng.randint(30, 200)) for _ in range(40)]
    shared = sentence(rng, words, 60)
    plain += [f"{a} {shared} {b}" for a, b in zip(plain[:5], plain[5:10])]
    plain += [t.replace(t.split()[20], "changed", 1) for t in plain[10:16]] + plain[:3]
    long = sentence(rng, words, 30_000)
    return plain + [long, "x" * 70_000, "", None, " \n\t", "one", "One", "ab " * 300, "a b c d e", "é" * 60, "é" * 60]


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    rows = [(i, t, None if i % 3 else "en", "s", 1, None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for _ in range(4):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    # Small limits make nodes branch and cut clusters into units.
    for options in ({}, {"node_rows": 2, "leaf_rows": 4, "unit_shingles": 150}):
        got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, **options).collect()}
        assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
        assert all(r.kept == (r.component_id == r.doc_id) for r in got.values())
        assert [got[i].component_id for i in range(len(sets))] == root


def test_similar_pairs_stay_linked_where_all_nodes_branch(spark):
    rows = []
    for pair in range(2000):
        words = [f"{pair}w{i}" for i in range(93)]
        changed = [w if i not in (40, 42) else "changed" for i, w in enumerate(words)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(changed))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert near_duplicates.near_duplicate_groups(docs, node_rows=1).where("kept").count() == 2000


def test_similarity_decides_which_copies_are_linked(spark):
    # The two texts share 86 of 106 shingles, a similarity of 0.81.
    words = [f"w{i}" for i in range(100)]
    twice = [w if i not in (30, 60) else "changed" for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(twice))], "doc_id bigint, text string")
    for similarity, kept in ((85, 2), (80, 1)):
        assert near_duplicates.near_duplicate_groups(docs, similarity).where("kept").count() == kept


def test_near_copies_that_do_not_part_meet_in_bounded_units(spark):
    rows = [(i, [7], bytes(near_duplicates.MINWISE)) for i in range(300)]
    copies = spark.createDataFrame(rows, "doc_id bigint, roots array<int>, minwise binary")
    nodes = near_duplicates.chosen_path_nodes(copies, node_rows=20, leaf_rows=100)
    units = collections.defaultdict(set)
    for r in nodes.collect():
        units[r.node].add(r.doc_id)
    assert max(map(len, units.values())) < 150
    assert len({(a, b) for unit in units.values() for a in unit for b in unit}) == 300 * 300


def test_tokens_equal_the_library_and_decode_exactly(docs, texts):
    ranks = pretokens.read_ranks("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=pretokens.PATTERN, special_tokens={},
                                mergeable_ranks=pretokens.parse_ranks(ranks))
    for row in bpe.encode_documents(docs, ranks).collect():
        text = texts[row.doc_id] or ""
        if len(text) < 60_000:
            assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_words_split_as_the_pattern_says():
    import regex

    rng, pattern = random.Random(1), regex.compile(pretokens.PATTERN)
    for _ in range(3000):
        parts = ["".join(rng.choices("a1 \n\t'srevtmdl!?é²一　\x1c​😀", k=rng.randint(0, 12))) for _ in range(3)]
        codes = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        heads = np.cumsum([0, *map(len, parts)])
        want = [m.start() + h for p, h in zip(parts, heads) for m in pattern.finditer(p)]
        assert pretokens.word_starts(codes, heads[:-1][np.diff(heads) > 0]).tolist() == want


def test_packing_places_every_token_once(docs):
    ranks = pretokens.read_ranks("byte_bpe_50k.tiktoken")
    rows = packing.pack_documents(docs, ranks, window=128).collect()
    whole = {r.doc_id: bytes(r.ids) for r in packing.tokenize(docs, ranks).collect()}
    pieces = collections.defaultdict(bytes)
    for r in sorted(rows, key=lambda r: r.start):
        assert len(pieces[r.doc_id]) == 4 * r.start
        pieces[r.doc_id] += bytes(r.ids)
    assert pieces == whole
    end = 0
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.sequence_id * 128 + r.offset == end and r.offset + r.length <= 128
        end += r.length


def test_licence_phrases_are_found_with_and_without_errors(spark):
    rows = [(1, "Released under the MIT  License."), (2, "the MIT Licence"), (3, "GNU General Public-License, and mit license"),
            (4, "emit licenses"), (5, None), (6, ""), (7, "apache\nlicense apache license"), (8, "plain words only")]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    exact = {i: [(s.label, s.first_word) for s in r.spans if s.edits == 0] for i, r in got.items()}
    assert exact == {1: [("mit", 3)], 2: [], 3: [("mit", 5), ("gpl", 1)], 4: [], 5: [], 6: [],
                     7: [("apache", 0), ("apache", 2)], 8: []}
    assert [(s.label, s.edits) for s in got[2].spans] == [("mit", 1)]
    assert [got[i].n_words for i in (1, 5, 6, 7)] == [5, 0, 0, 4] and not got[8].spans


def test_fingerprints_follow_what_texts_share(spark, docs, texts):
    moved = "".join(random.Random(2).choices("abcdefgh ", k=5000))
    pairs = [(t, t) for t in texts] + [(moved, "a few words before " + moved), (moved, moved[::-1]), ("", None), ("", "some"), ("some", "")]
    rows = [(i, "kept", a, b) for i, (a, b) in enumerate(pairs)]
    frame = spark.createDataFrame(rows, "doc_id int, count string, text string, copy string")
    got = {r.doc_id: r for r in fingerprints.compare_texts(frame, ("copy",)).collect()}
    for i, text in enumerate(texts):
        assert got[i].fingerprint == got[i].copy_fingerprint and got[i].near_copy == 1 and got[i]["count"] == "kept"
        assert got[i].fingerprint == fingerprints.fingerprints([(text or "").encode()])[0].tobytes().hex()
    moved_row, reverse, both_empty, first_empty, second_empty = (got[len(texts) + i].near_copy for i in range(5))
    assert moved_row > 0.9 and reverse < 0.1 and (both_empty, first_empty, second_empty) == (1, 0, 0)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (7, 7), (99, 98)], "a int, b int")
    got = dict(connected_components(edges).collect())
    assert got == {**{i: 0 for i in range(41)}, 98: 98, 99: 98}


def test_url_rules_and_model(spark):
    urls = ["https://A.Example.ORG/es/1", "http://example.org/en/12?x", "http://news.com/fr/1", "http://news.com/de/1",
            "http://x.org", None, "no scheme", "http://free-casino.example.net/en/1", "http://garden.example.net/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    model = url_filter.train_url_filter(url_filter.labelled_urls(spark))
    got = {r.page_id: r for r in url_filter.filter_urls(pages, model).collect()}
    assert [got[i].rule for i in range(9)] == ["example.org/es/", "example.org/en/1", "com/fr/", "com/de/", *[None] * 5]
    assert [got[i].verdict for i in (0, 1, 2, 3, 7, 8)] == ["block", "block", "allow", "block", "block", "allow"]
    assert (got[0].host, got[0].path, got[5].host, got[6].path) == ("a.example.org", "/es/1", "", "")


def test_classifiers_on_documents_they_did_not_learn_from(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    langs = language_id.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    right, count = langs.selectExpr("avg(int(lang = lang_pred))", "count(*)").first()
    assert count > 1000 and right > 0.99
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rated = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert rated.where("quality = 1").selectExpr("avg(predicted)").first()[0] > 0.99
    assert rated.where("quality = 0").selectExpr("avg(predicted)").first()[0] < 0.2


def test_unlearned_languages_are_rejected_despite_odd_rows_in_the_sample(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")) \
        .select("doc_id", "text", "lang")
    # Letters without sense, made up for this test and labelled as Spanish.
    odd = [(-i, "".join(random.Random(i).choices("qxzwkjvy", k=300)), "es") for i in range(1, 7)]
    model = language_id.train_languages(docs.union(spark.createDataFrame(odd, docs.schema)))
    foreign = [
        "La città si trova nella parte settentrionale del paese e conta circa ventimila abitanti, che vivono "
        "soprattutto di agricoltura e di piccolo commercio. Ogni anno gli abitanti organizzano una grande festa.",
        "Miasto leży w północnej części kraju i liczy około dwudziestu tysięcy mieszkańców, którzy utrzymują się "
        "głównie z rolnictwa oraz drobnego handlu. Każdego roku mieszkańcy organizują wielkie święto.",
        "Kaupunki sijaitsee maan pohjoisosassa ja siellä asuu noin kaksikymmentätuhatta asukasta, jotka saavat "
        "elantonsa pääasiassa maataloudesta. Joka vuosi asukkaat järjestävät suuren juhlan."]
    texts = spark.createDataFrame(list(enumerate(foreign)), "doc_id int, text string")
    assert language_id.keep_known_languages(texts, model).count() == 0
    assert language_id.keep_known_languages(docs, model).count() > 0.999 * docs.count()


def test_long_words_keep_apart(spark):
    # Two words of over 4,096 characters that weighted sums of characters would confuse.
    first, second = "a" + "k" * 4095 + "b", "d" + "k" * 4095 + "a"
    rows = [(1, f"x {first} y"), (2, f"x {second} y"), (3, f"x {first} y".upper())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    roots = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert roots == {1: 1, 2: 2, 3: 1}
    decoded = {r.doc_id: r.decoded.decode() for r in bpe.encode_documents(docs, pretokens.read_ranks("byte_bpe_50k.tiktoken")).collect()}
    assert decoded == dict(rows)


def test_words_of_every_character_equal_the_library():
    ranks = pretokens.read_ranks("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=pretokens.PATTERN, mergeable_ranks=pretokens.parse_ranks(ranks), special_tokens={})
    texts = [f"x{chr(c)}x 1{chr(c)}1" for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x32000 or c % 97 == 0)]
    own = pretokens.WordEncoder(ranks).ids(texts)
    wrong = [hex(ord(t[1])) for t, ids in zip(texts, own) if np.frombuffer(ids, "<u4").tolist() != library.encode_ordinary(t)]
    assert wrong == []


def test_a_text_full_of_notices_takes_linear_time(spark):
    text = "under the MIT license, or apache licence; " * 25_000
    row = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()[0]
    exact = [s.first_word for s in row.spans if (s.label, s.edits) == ("mit", 0)]
    assert exact == list(range(2, 7 * 25_000, 7))
    assert sum(s.label == "apache" for s in row.spans) == 25_000


def test_one_large_row_group_is_dealt_out(spark, tmp_path):
    # Made-up texts of hexadecimal digits, all in one row group.
    text = F.concat_ws(" ", *(F.sha2(F.concat("id", F.lit(f"-{i}")), 256) for i in range(16)))
    spark.range(6000).select((F.col("id") % 5000).alias("doc_id"), text.alias("text"), F.lit("en").alias("lang")) \
        .coalesce(1).write.parquet(str(tmp_path / "one"))
    docs = spark.read.parquet(str(tmp_path / "one"))
    kept = corpus_pipeline.known_languages(spark, docs, str(tmp_path))
    sizes = [r[1] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) > 5000 and max(sizes) < sum(sizes) / 2
    assert sorted(spread_rows(docs).collect()) == sorted(docs.collect())
    few = docs.limit(100)
    assert spread_rows(few) is few
