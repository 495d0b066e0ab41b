"""SentencePiece encoding and decoding as a stream.

The encoder walks over a text once and keeps, for every end position in a
window as long as the longest piece, the piece that ends the best path there.
As soon as all paths that are still alive pass through one boundary, the ids
before it are final: they are emitted and their part of the text is dropped,
so memory stays bounded for texts of any length.

The vocabulary is one of merged pairs, so a path is alive while the tokenizer
itself would leave each pair of neighbouring pieces unmerged. Exactly one
piece can then end at each position, and the ids are those of the public
library. Between two characters that no piece has side by side there is always
a boundary, in particular before each word; parts between such boundaries that
were seen before are not walked again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from .common import add_columns, read_table

SPACE = "▁"
FIELDS = StructType([
    StructField("ids", ArrayType(IntegerType())),
    StructField("restored", BooleanType()),
])


class PieceModel:
    """A vocabulary of merged pairs with byte fallback, read from a model file's bytes."""

    def __init__(self, model: bytes, remembered: int = 1_000_000):
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = loaded.get_piece_size()
        self.score: dict[str, float] = {}
        self.number: dict[str, int] = {}
        self.byte = [loaded.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spelled: list[bytes] = [b""] * size
        for i in range(size):
            if loaded.is_byte(i):
                self.spelled[i] = bytes([int(loaded.id_to_piece(i)[3:5], 16)])
            elif not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_unused(i)):
                piece = loaded.id_to_piece(i)
                self.score[piece], self.number[piece] = loaded.get_score(i), i
                self.spelled[i] = piece.replace(SPACE, " ").encode()
        self.longest = max(map(len, self.number))
        self.inside = {p[k:k + 2] for p in self.number for k in range(len(p) - 1)}
        self.remembered, self.remembered_length = remembered, 64
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging its best neighbours one pair at a time."""
        parts, score, never = list(text), self.score.get, -np.inf
        joined = [score(a + b, never) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > never:
            k = joined.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del joined[k]
            if k:
                joined[k - 1] = score(parts[k - 1] + parts[k], never)
            if k < len(joined):
                joined[k] = score(parts[k] + parts[k + 1], never)
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the tokenizer leaves these neighbours as they are (``left`` is empty at the start)."""
        if len(self.pairs) >= self.remembered:
            self.pairs.clear()
        apart = self.merged(left + right) == ([left, right] if left else [right])
        self.pairs[left, right] = apart
        return apart

    def stream(self, parts: Iterable[str]) -> Iterator[list[str]]:
        """Final pieces of a text that arrives in parts, as soon as they are certain."""
        text, before = "", ""  # what is not final yet, and the last final piece
        last: list[str] = []  # last[k]: the piece that ends after character k of the text
        number, pairs, longest = self.number, self.pairs, self.longest
        for part in parts:
            text += part
            for end in range(len(last) + 1, len(text) + 1):
                if last:  # most often the piece before grows by one character
                    begin = end - 1 - len(last[-1])
                    piece = text[begin:end]
                    if piece in number and pairs.get((last[begin - 1] if begin else before, piece)):
                        last.append(piece)
                        continue
                for begin in range(end - longest if end > longest else 0, end):
                    piece = text[begin:end]
                    if piece in number or end - begin == 1:
                        left = last[begin - 1] if begin else before
                        alive = pairs.get((left, piece))
                        if alive or alive is None and self.stay_apart(left, piece):
                            last.append(piece)
                            break
            if len(text) >= 4 * longest:
                final = self._shared_boundary(last)
                if final:
                    pieces = self._back(last, final)
                    yield pieces
                    before, text, last = pieces[-1], text[final:], last[final:]
        if text:
            yield self._back(last, len(last))

    def _shared_boundary(self, last: list[str]) -> int:
        """The last boundary on the paths to every position that a coming piece may follow."""
        ends = set(range(len(last) - self.longest + 1, len(last) + 1))
        while len(ends) > 1:
            furthest = max(ends)
            ends.remove(furthest)
            ends.add(furthest - len(last[furthest - 1]))
        return ends.pop()

    @staticmethod
    def _back(last: list[str], end: int) -> list[str]:
        pieces = []
        while end:
            pieces.append(last[end - 1])
            end -= len(pieces[-1])
        return pieces[::-1]

    def _part(self, part: str) -> bytes:
        """Ids of text that starts and ends at certain boundaries, as packed 32-bit numbers."""
        ids = array("i")
        for pieces in self.stream(part[k:k + self.longest] for k in range(0, len(part), self.longest)):
            for piece in pieces:
                known = self.number.get(piece)
                ids.extend([known] if known is not None else [self.byte[b] for b in piece.encode()])
        return ids.tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of one word with the spaces before it, remembered unless it is very long."""
        packed, start = [], 0
        for k in range(1, len(word) + 1):
            if k == len(word) or word[k - 1:k + 1] not in self.inside:
                part = word[start:k]
                ids = self.words.get(part)
                if ids is None:
                    ids = self._part(part)
                    if k - start <= self.remembered_length:
                        self.words[part] = ids
                packed.append(ids)
                start = k
        if len(self.words) >= self.remembered:
            self.words.clear()
        out = b"".join(packed)
        if len(packed) > 1 and len(word) <= self.remembered_length:
            self.words[word] = out
        return out

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, as the public library gives them."""
        if not text:
            return np.empty(0, np.int32)
        words = text.replace(SPACE, " ").split(" ")
        if "" in words:
            marked = SPACE + text.replace(" ", SPACE)
            words = re.findall(f"{SPACE}+[^{SPACE}]*", marked)
        else:
            words = [SPACE + w for w in words]
        known = self.words.get
        return np.frombuffer(b"".join([known(w) or self._word(w) for w in words]), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a list of ids; bytes that form no character become U+FFFD."""
        spelled = self.spelled
        return b"".join([spelled[i] for i in ids]).decode(errors="replace")[1:]


@lru_cache(maxsize=2)
def _model(data: bytes) -> PieceModel:
    return PieceModel(data)


def encode_documents(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Add ``ids``, the piece ids of the whole text, and ``restored``: whether they decode to it.

    ``model`` is the content of a SentencePiece model file. A null text has null
    ids; an empty one has none. A text that itself holds the space mark U+2581
    cannot be restored, since the mark decodes to a space.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(columns: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        pieces = _model(sent.value)
        for column in columns:
            ids, restored = [], []
            for value in column:
                text = value.as_py()
                ids.append(None if text is None else pieces.encode(text))
                restored.append(None if text is None else pieces.decode(ids[-1].tolist()) == text)
            yield [pa.array(ids, pa.list_(pa.int32())), pa.array(restored, pa.bool_())]

    return add_columns(docs, FIELDS, compute, text_col)


def model_bytes(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The vocabulary file, from ``folder`` or the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """One row of ids for each document."""
    found = encode_documents(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.size("ids").alias("n_ids"), "ids", "restored")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encoded(read_table(spark, source_dir, "documents", ["doc_id", "text"]), model_bytes())
