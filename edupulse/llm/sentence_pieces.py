"""SentencePiece encoding and decoding of whole texts, for models that merge pieces.

Merging starts from single characters and always joins the neighbours whose piece has the
best score.  The same ids are found here from left to right: take the longest piece that
starts at a position, check that merging would keep it apart from the piece before it, and
step back where nothing fits.  A sequence whose neighbours all pass this check is the one
that merging gives, and there is only one such sequence for each beginning of a text, so a
position that failed once never needs another try.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm.blocks import Block, map_blocks

BLANK = "▁"
CACHED_WORDS = 400_000
CACHED_PAIRS = 1 << 18
# Longer words are rare and would fill the cache with texts.
CACHED_LENGTH = 64


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> dict[int, bytes]:
    """The bytes that each id stands for: none for begin, end and unknown."""
    def meaning(i: int) -> bytes:
        if model.is_control(i) or model.is_unknown(i):
            return b""
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace(BLANK, " ").encode()
    return {i: meaning(i) for i in range(model.get_piece_size())}


class PieceEncoder:
    """Ids of texts by the model of a ``.model`` file, with a bounded cache of words.

    The model has to be of the merging kind, with pieces for single bytes.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        kinds = range(self.model.get_piece_size())
        single_bytes = [i for i in kinds if self.model.is_byte(i)]
        if len(single_bytes) != 256:
            raise ValueError("the model has no pieces for single bytes")
        ids = {self.model.id_to_piece(i): i for i in kinds if not (
            self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        self.scores = {piece: self.model.get_score(i) for piece, i in ids.items()}
        self.ids = {piece: i.to_bytes(4, "little") for piece, i in ids.items()}
        self.bytes = piece_bytes(self.model)
        self.byte_ids = np.zeros(256, "<u4")
        self.byte_ids[[self.bytes[i][0] for i in single_bytes]] = single_bytes
        # Of each piece the next shorter one that starts alike, at last its first character.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in ids), p[:len(p) > 1]) for p in ids}
        # Backwards, all pieces that start at a place end there, the longest first.
        self.backwards = ahocorasick.Automaton()
        for piece in ids:
            self.backwards.add_word(piece[::-1], piece)
        self.backwards.make_automaton()
        # Words are merged on their own where no piece reaches from one into the blanks before
        # the next; so are control characters that no piece holds.
        self.joined = any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in ids)
        lone = re.escape("".join({chr(i) for i in range(32)} - set("".join(ids))))
        self.split = re.compile("(?s).+" if self.joined else
                                f"{BLANK}+[^{BLANK}{lone}]*|[^{BLANK}{lone}]+|[{lone}]").findall
        self.fits = lru_cache(CACHED_PAIRS)(self._fits)
        self.words: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces that merging makes of a short text; of equal scores the leftmost goes first."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > -np.inf:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], -np.inf)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], -np.inf)
        return parts

    def _fits(self, before: str, piece: str) -> bool:
        """Whether merging leaves the two pieces as they are (``before`` is empty at the start)."""
        return self.merged(before + piece) == ([before, piece] if before else [piece])

    def pieces(self, word: str) -> list[str]:
        longest = [*word, ""]
        last = -1
        for end, piece in self.backwards.iter(word[::-1]):
            if end != last:
                longest[-2 - end], last = piece, end
        failed, fits, shorter = bytearray(len(word) // 8 + 1), self.fits, self.shorter
        found, at, piece = [""], 0, longest[0]
        while at < len(word):
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and fits(found[-1], piece):
                    break
                piece = shorter.get(piece, "")
            if piece:
                found.append(piece)
                at, piece = end, longest[end]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at, piece = at - len(piece), shorter.get(piece, "")
        return found[1:]

    def merged_ids(self, word: str) -> bytes:
        """Ids of a word with its leading blanks; characters without a piece become bytes."""
        return b"".join([self.ids.get(p) or self.byte_ids[np.frombuffer(p.encode(), np.uint8)].tobytes()
                         for p in self.pieces(word)])

    def word_ids(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            found = self.merged_ids(word)
            if len(word) <= CACHED_LENGTH:
                if len(self.words) >= CACHED_WORDS:
                    self.words.clear()
                self.words[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers, with the begin and end ids."""
        begin, end = (i.to_bytes(4, "little") for i in (self.model.bos_id(), self.model.eos_id()))
        return b"".join([begin, *map(self.word_ids, self.split(self.model.normalize(text))), end])

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids, without the blank that encoding puts before it."""
        text = b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker, so that later tasks find its words cached."""
    return PieceEncoder(model)


def read_model(name: str, folder: str | None = None) -> bytes:
    """A model file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row of ``docs``: doc_id, ids (little-endian unsigned 32-bit) and the text they decode to.

    Null and empty texts have the begin and end ids alone; repeated rows are encoded each,
    an empty table gives no rows, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(block: Block) -> pa.RecordBatch:
        encoder = piece_encoder(shared.value)
        ids = [encoder.encode(block.raw(i).decode(errors="replace")) for i in range(len(block.starts) - 1)]
        return pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(ids, pa.binary()),
             pa.array(map(encoder.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return map_blocks(docs, work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and checksums of every document's ids and of the text they decode to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_pieces(docs, read_model("piece_bpe_32k.model")).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
