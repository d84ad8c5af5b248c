"""Piece encoding and token alignment against the tokenizer libraries and plain versions."""

import bisect
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from edupulse.llm import sentence_pieces, token_alignment
from edupulse.llm.pretokens import parse_ranks, read_ranks

SCHEMA = "doc_id bigint, text string, ids string, n_a int, place int, pairs string"


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    parts = ["  ", " ", "▁", "a", "e", "the", "ation", "\n", "\t", "\0", "é", "漢", "😀", "ﬁ", "<s>", "<0x41>", "....", "=", "12", "'s"]
    mixed = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(200)]
    words = [" ".join("".join(rng.choices("aeinorst", k=rng.randint(1, 12))) for _ in range(80)) for _ in range(40)]
    runs = [c * n for c in (" ", "a", "=", ".") for n in (1, 2, 15, 16, 17, 33)]
    return mixed + words + runs + [None, "", "same text", "same text", "x" * 50_000, " ".join(words * 30)]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("texts")
    rows = [(i, t, "other", 1, 2, "columns") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([], SCHEMA).write.parquet(str(path / "none" / "documents.parquet"))
    return str(path)


def digest(ids):
    return hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_pieces_equal_those_of_the_library(spark, folder, texts, library):
    got = {r.doc_id: r for r in sentence_pieces.document_pieces(spark, folder).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert (got[i].n_tokens, got[i].ids_sha256) == (len(ids), digest(ids)), text
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def links(a, b, a_bytes, b_bytes):
    """Groups of two tokenizations of the same bytes."""
    ends_a, ends_b = (np.cumsum([len(pieces[i]) for i in ids]).tolist() for ids, pieces in ((a, a_bytes), (b, b_bytes)))
    cuts = sorted(set(ends_a) & set(ends_b))
    groups = defaultdict(lambda: ([], []))
    for side, ids, ends in ((0, a, ends_a), (1, b, ends_b)):
        for i, end in zip(ids, ends):
            groups[bisect.bisect_left(cuts, end)][side].append(i)
    return [groups[i] for i in range(len(cuts))]


def test_alignment_equals_a_plain_version(spark, folder, texts, library):
    byte_level = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    a_bytes = {i: raw for raw, i in parse_ranks(read_ranks("byte_bpe_50k.tiktoken")).items()}
    b_bytes = sentence_pieces.piece_bytes(library)
    expected, counts = {}, Counter()
    for i, text in enumerate(texts):
        a, b = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids, library.encode(text or "")
        raw = (" " + (text or "")).encode()
        same = text and b"".join(a_bytes[t] for t in a) == raw == b"".join(b_bytes[t] for t in b)
        groups = links(a, b, a_bytes, b_bytes) if same else []
        pairs = Counter((x, y) for ours, theirs in groups for x in ours for y in theirs)
        counts.update(pairs.keys())
        expected[i] = groups, pairs
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)

    # With few frequent pairs, most counts are joined.
    def statistics(frequent):
        if frequent is None:
            return token_alignment.document_alignment(spark, folder)
        model = read_ranks("byte_bpe_50k.tiktoken"), sentence_pieces.read_model("piece_bpe_32k.model")
        aligned = token_alignment.align_documents(spark.read.parquet(f"{folder}/documents.parquet"), *model)
        placed = aligned.withColumn("place", aligned.doc_id)
        return token_alignment.link_statistics(placed, token_alignment.Aligner(*model).partner, frequent)

    for frequent in (None, 5):
        got = {r.doc_id: r for r in statistics(frequent).collect()}
        assert len(got) == len(texts)
        for i, (groups, pairs) in expected.items():
            row = got[i]
            assert (row.n_a, row.n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1)), texts[i]
            assert (row.n_groups, row.n_links) == (len(groups), sum(pairs.values()))
            assert row.n_best == sum(n for p, n in pairs.items() if counts[p] == best[p[0]])
            assert row.count_sum == sum(n * counts[p] for p, n in pairs.items())
            if frequent is None:
                text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
                assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if groups else "")


def test_empty_tables_have_no_tokens(spark, folder):
    for query in (sentence_pieces.document_pieces, token_alignment.document_alignment):
        assert query(spark, f"{folder}/none").collect() == []
