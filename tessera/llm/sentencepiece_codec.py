"""Encoding and decoding with a SentencePiece BPE vocabulary, by a table of last tokens.

The tokens of a text's beginning never depend on what follows them in this way: a run of tokens is
the encoding of its text exactly when every two neighbours are the encoding of theirs. So each
prefix of a text has one last token: the one among the vocabulary entries that end there, found
by an automaton, which is compatible with the last token of the prefix it leaves. Filling that
table takes one pass; reading it backwards gives the ids.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import append
from tessera.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Encoded stretches that a worker remembers, and the longest that it does, in characters.
REMEMBERED, LONGEST = 800_000, 40
NEVER = float("inf")
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"


class PieceCodec:
    """Encodes and decodes texts as the vocabulary file's own library does."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(n)]
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.bytes = {int(self.pieces[i][3:-1], 16): i for i in range(n) if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        special = {i for i in range(n) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.silent = {i for i in special if model.is_control(i)}
        self.ids = {x: i for i, x in enumerate(self.pieces) if i not in special and not model.is_unused(i)}
        self.rank = {x: -model.get_score(i) for x, i in self.ids.items()}
        self.parts: dict[str, tuple[str, str]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in sorted(self.ids, key=len):
            if self._merge(piece) == [piece]:
                # with the tokens that may stand before it, as far as it has been asked
                self.automaton.add_word(piece, (piece, len(piece), {"": True}))
        self.automaton.make_automaton()
        self.stretch = self._stretches()
        self.memory: dict[str, bytes] = {}

    def _stretches(self) -> re.Pattern:
        """What cuts a text where no vocabulary entry reaches across, so that parts can be reused."""
        longer = [x for x in self.ids if len(x) > 1]
        if any(re.search(f"[^{SPACE}]{SPACE}", x) for x in longer):
            return re.compile("(?s).+")
        used = set("".join(longer))
        alone = "".join(re.escape(chr(i)) for i in range(128) if chr(i) not in used)
        after_letter = {x[i + 1] for x in longer for i in range(len(x) - 1) if re.match(LETTER, x[i])}
        marks = "".join(re.escape(x) for x in string.punctuation if x not in after_letter)
        word = f"{SPACE}*{LETTER}+(?=[{marks}])|" if marks else ""
        return re.compile(f"{word}[{alone}]|{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+")

    def _merge(self, piece: str) -> list[str]:
        """Join the best-ranked pair of a vocabulary entry's characters until none is left.

        Remembers which two parts an entry is made of.
        """
        parts = list(piece)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == NEVER:
                break
            at = ranks.index(best)
            self.parts.setdefault(parts[at] + parts[at + 1], (parts[at], parts[at + 1]))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at one edge of a token while it is built, with the rank that ends it."""
        steps, until = [], NEVER
        while True:
            steps.append((piece, until))
            if piece not in self.parts:
                return steps[::-1]
            until = self.rank[piece]
            piece = self.parts[piece][side]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether the two tokens are the encoding of their joined text.

        They are unless, at some moment of building both, the parts that face each other would
        join before either is used up. Of equal ranks the leftmost join comes first.
        """
        ours, theirs = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, until_a), (b, until_b) = ours[i], theirs[j]
            joint = self.rank.get(a + b, NEVER)
            if joint < until_a and joint <= until_b and joint < NEVER:
                return False
            if until_a == until_b == NEVER:
                return True
            if until_a <= until_b:
                i += 1
            else:
                j += 1

    def _encode(self, text: str) -> bytes:
        """Ids of a stretch of text that no vocabulary entry reaches into or out of."""
        last = [""]
        filled = 0
        for at, (piece, length, after) in self.automaton.iter(text):
            if at < filled:
                continue
            while filled < at:  # characters that the vocabulary lacks
                last.append(text[filled])
                filled += 1
            before = last[at + 1 - length]
            fits = after.get(before)
            if fits is None:
                fits = after[before] = before not in self.ids or self._compatible(before, piece)
            if fits:
                last.append(piece)
                filled += 1
        last.extend(text[filled:])
        ids, at = [], len(text)
        while at:
            piece = last[at]
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.bytes[b] for b in reversed(piece.encode()))
            at -= len(piece)
        return array("I", reversed(ids)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids with begin and end ids, each as four bytes, lowest first."""
        out = [array("I", [self.begin]).tobytes()]
        memory = self.memory
        for part in self.stretch.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            ids = memory.get(part)
            if ids is None:
                ids = self._encode(part)
                if len(part) <= LONGEST:
                    if len(memory) >= REMEMBERED:
                        memory.clear()
                    memory[part] = ids
            out.append(ids)
        out.append(array("I", [self.end]).tobytes())
        return b"".join(out)

    @property
    def surfaces(self) -> list[bytes]:
        """The bytes that each id stands for."""
        if not hasattr(self, "_surfaces"):
            self._surfaces = [b"" if i in self.silent else bytes([self.byte_of[i]]) if i in self.byte_of
                              else x.replace(SPACE, " ").encode() for i, x in enumerate(self.pieces)]
        return self._surfaces

    def decode(self, ids: bytes) -> str:
        """Text of ids as `encode` gives them; the space before the first word goes."""
        surfaces = self.surfaces
        text = b"".join([surfaces[i] for i in memoryview(ids).cast("I")]).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(1)
def load_codec(path: str) -> PieceCodec:
    """The codec of a vocabulary file, built once in each worker process."""
    return PieceCodec(path)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """`docs` with columns ids, four bytes each, and decoded, the text that these ids give back.

    `model` is the path of a SentencePiece BPE vocabulary on the driver; Spark hands the file to
    the executors. A null text counts as empty: its ids are begin and end alone.
    """
    docs.sparkSession.sparkContext.addFile(model)
    name = os.path.basename(model)

    def code(part: pa.RecordBatch) -> list:
        codec = load_codec(SparkFiles.get(name))
        ids = [codec.encode(x or "") for x in part.column("text").to_pylist()]
        return [pa.array(ids, pa.binary()), pa.array([codec.decode(x) for x in ids], pa.string())]

    return append(docs, "ids binary, decoded string", code)


def digest_codes(coded: DataFrame) -> DataFrame:
    """Per document the number of tokens and the digests of its ids and of its decoded text."""
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def code_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; `tokenizers` is the folder of vocabulary files."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL)
    return digest_codes(encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), model))
