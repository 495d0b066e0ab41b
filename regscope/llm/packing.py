"""Best-fit packing: documents laid end to end in as few training sequences as possible.

Documents are tokenised, closed with an end id and, only if longer than a
sequence, cut into pieces. The pieces are packed by minimum bin slack: for one
sequence at a time, the longest piece that is left is completed with the
combination of other pieces that fills it best, found by a subset-sum search over
a bitset of reachable lengths, and the combination is removed.

Only the number of pieces of each length matters for that search, and there are no
more lengths than a sequence has tokens. A combination is removed as often as its
lengths last, so the plan stays small for any corpus. Tasks then look up the place
of each piece from its number among those of its length.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from .common import numbered, read_table, saved, text_bytes


PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]*")  # the same after normalisation, but for capitals


class WordIds:
    """Token ids of texts by a tokenizer that lower-cases and never joins what white space parts.

    Each distinct word is encoded once and remembered, up to ``remembered`` words. The
    library normalises words slowly, so plain ones are split by the tokenizer's own
    pattern, and only parts not met before go through its vocabulary.
    """

    def __init__(self, tokenizer: str, remembered: int = 1_000_000, longest: int = 64):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        self.library = Tokenizer.from_str(tokenizer)
        self.library.encode_special_tokens = True  # their names in a text are ordinary text
        self.split = regex.compile(json.loads(tokenizer)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.model, self.as_bytes = self.library.model, ByteLevel(add_prefix_space=False, use_regex=False)
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.remembered, self.longest = remembered, longest

    def part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            found = [t.id for spelled, _ in self.as_bytes.pre_tokenize_str(part) for t in self.model.tokenize(spelled)]
            ids = array("I", found).tobytes()
            if len(part) <= self.longest:
                if len(self.parts) >= self.remembered:
                    self.parts.clear()
                self.parts[part] = ids
        return ids

    def word(self, word: bytes) -> bytes:
        text = word.decode()
        if PLAIN.fullmatch(text):
            ids = b"".join(map(self.part, self.split(text.lower())))
        else:
            ids = array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        if len(word) <= self.longest:
            if len(self.words) >= self.remembered:
                self.words.clear()
            self.words[word] = ids
        return ids

    def __call__(self, text: bytes) -> bytes:
        """The ids of ``text`` as unsigned 32-bit numbers."""
        known = self.words.get
        return b"".join([known(w) or self.word(w) for w in text.split()])


def document_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text", ids: bool = False,
) -> DataFrame:
    """The pieces of every document: piece, start, length, ids_crc32 and, if asked for, the ids."""
    fields = [
        StructField(key, docs.schema[key].dataType), StructField("piece", IntegerType()), StructField("start", LongType()),
        StructField("length", LongType()), StructField("ids_crc32", LongType()),
        *([StructField("ids", ArrayType(IntegerType()))] if ids else []),
    ]
    schema = StructType(fields)
    arrow = to_arrow_schema(schema)
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordIds(tokenizer)
        for batch in batches:
            rows, found = [], []
            for k, content in enumerate(text_bytes(batch.column(1))):
                whole = encode(content or b"") + end
                for start in range(0, len(whole), 4 * capacity):
                    rows.append(k)
                    found.append((start // (4 * capacity), start // 4, whole[start:start + 4 * capacity]))
            columns = [
                batch.column(0).take(pa.array(rows, pa.int64())), [p for p, _, _ in found], [s for _, s, _ in found],
                [len(part) // 4 for _, _, part in found], [crc32(part) for _, _, part in found],
                *([[np.frombuffer(part, np.int32) for _, _, part in found]] if ids else []),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if isinstance(c, list) else c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return docs.select(key, text).mapInArrow(run, schema)


def fullest(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """The combination of lengths that fills ``room`` best, as (length, how often), longest lengths first tried."""
    steps, reached, goal = [], 1, 1 << room
    within = 2 * goal - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= reached << length * take & within
            left, take = left - take, take * 2
        if reached & goal:
            break
    filled, chosen = reached.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> filled & 1:
            filled -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return sorted(chosen.items(), reverse=True)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Combinations of lengths that use up ``counts``, each with the number of sequences it fills."""
    counts = {length: n for length, n in counts.items() if n}
    plan = []
    while counts:
        longest = max(counts)
        others = {length: n - (length == longest) for length, n in counts.items()}
        chosen = dict(fullest({length: n for length, n in others.items() if n}, capacity - longest))
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[length] // often for length, often in chosen.items())
        plan.append((times, sorted(chosen.items(), reverse=True)))
        for length, often in chosen.items():
            counts[length] -= times * often
            if not counts[length]:
                del counts[length]
    return plan


class Places:
    """Where the pieces of each length go, by their number among the pieces of that length."""

    def __init__(self, plan: Sequence[tuple[int, list[tuple[int, int]]]]):
        given: dict[int, int] = {}
        rows, sequence = [], 0
        for times, lengths in plan:
            offset = 0
            for length, often in lengths:
                first = given.get(length, 0)
                rows.append((length, first, often, sequence, offset))
                given[length] = first + times * often
                offset += length * often
            sequence += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.length, self.first, self.often, self.sequence, self.offset = table.T.copy()

    def __call__(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of every piece."""
        row = np.zeros(len(length), np.int64)
        for one in np.unique(length):
            low, high = np.searchsorted(self.length, [one, one + 1])
            chosen = length == one
            row[chosen] = low - 1 + np.searchsorted(self.first[low:high], number[chosen], side="right")
        number = number - self.first[row]
        often = self.often[row]
        return self.sequence[row] + number // often, self.offset[row] + number % often * length


def packed(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text", ids: bool = False,
) -> DataFrame:
    """Every piece of ``docs`` with its sequence and its offset there.

    ``tokenizer`` is the JSON text of a tokenizer that drops white space. Each
    document ends with ``end_id``; a null or empty text is that id alone. Only
    documents longer than ``capacity`` are cut. Repeated rows are packed as often as
    they occur; further columns are left out; an empty table gives no rows. With
    ``ids`` the pieces carry their token ids, from which ``sequences`` are built.
    """
    pieces = saved(document_pieces(docs, tokenizer, capacity, end_id, key, text, ids))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    places = Places(packing_plan(counts, capacity))
    ranked = numbered(pieces, "length", [key, "piece"]).drop("total")
    schema = StructType([f for f in ranked.schema if f.name != "pos"] + [StructField("sequence_id", LongType()), StructField("offset", LongType())])
    names = schema.names

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            put = places(*[batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "pos")])
            kept = [batch.column(c) for c in names[:-2]]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, put)], names=names)

    return ranked.mapInArrow(place, schema).select(*pieces.columns, "sequence_id", "offset")


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and all its ids, from pieces that carry theirs."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file's text (default: ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Packs all documents into training sequences of 2048 tokens."""
    return packed(read_table(spark, source_dir, "documents", ["doc_id", "text"]), tokenizer_json())
