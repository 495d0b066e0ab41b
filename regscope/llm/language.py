"""Language identification with one filter that answers for all languages at once.

The filter is a Bloom filter whose slots hold one bit for each language. A
lookup takes the slots of an n-gram and keeps the bits that all of them have:
these are the languages that use the n-gram. Counting the bits over a text, less
the hits that a filter as full as this gives by chance, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .common import add_columns, read_table, saved

FIELDS = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
UNKNOWN = "und"
_MIX = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)]


@cache
def _letters() -> np.ndarray:
    """Whether each Unicode character is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """Lower-cased groups of three characters around a letter, packed into numbers; other characters count as spaces."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    packed = np.where(letter, codes, 32).astype(np.uint64)
    return ((packed[:-2] << np.uint64(42)) | (packed[1:-1] << np.uint64(21)) | packed[2:])[letter[1:-1]]


def slots(grams: np.ndarray, bits: int) -> list[np.ndarray]:
    return [((grams ^ (grams >> np.uint64(29))) * m) >> np.uint64(64 - bits) for m in _MIX]


@dataclass
class LanguageFilter:
    languages: list[str]  # most common first
    table: np.ndarray  # slots x words of 64 languages
    bits: int

    def __post_init__(self) -> None:
        columns = [(self.table[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1) for k in range(len(self.languages))]
        self.by_chance = np.array([c.mean() ** len(_MIX) for c in columns])

    def decide(self, text: str | None) -> tuple[str, float]:
        grams = trigrams(text)
        if not grams.size or not self.languages:
            return UNKNOWN, 0.0
        first, *others = slots(grams, self.bits)
        masks = self.table[first]
        for s in others:
            masks = masks & self.table[s]
        hits = np.array([
            np.count_nonzero(masks[:, k // 64] & np.uint64(1 << (k % 64))) for k in range(len(self.languages))
        ])
        real = (hits / grams.size - self.by_chance) / np.maximum(1 - self.by_chance, 1e-9)
        best = int(real.argmax())
        return self.languages[best], float(min(1.0, max(0.0, real[best])))


def learn_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
    docs_per_language: int = 5_000, typical: float = 0.2, bits: int = 20,
) -> LanguageFilter:
    """Fit the filter on labelled documents; rows without text or language are left out.

    A language with more than about ``docs_per_language`` documents is learned
    from so many of them, chosen by a hash of the text. It gets an n-gram that is
    at least ``typical`` times as frequent in it as in the language that uses it
    most. The filter has ``2 ** bits`` slots, whatever the size of the input.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL"
    )
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    languages = [r.lang for r in sizes]
    if not languages:
        return LanguageFilter([], np.zeros((1 << bits, 1), np.uint64), bits)
    share: Column = F.element_at(
        F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, docs_per_language / r["count"])]), F.col("lang")
    )
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    number = {x: k for k, x in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[int, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.setdefault(number[lang], []).append(trigrams(text))
            for lang, grams in held.items():
                values, counts = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(values.size, lang, np.int32)), pa.array(values.view(np.int64)), pa.array(counts.astype(np.int64))],
                    names=["lang", "gram", "n"],
                )

    counts = saved(sample.mapInArrow(count, "lang int, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    highest = rates.groupBy("gram").agg(F.max("rate").alias("highest"))
    members = rates.join(highest, "gram").where((F.col("rate") >= typical * F.col("highest")) & (F.col("n") > 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column(1).to_numpy().view(np.uint64)
            for s in slots(grams, bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s.astype(np.int64)), batch.column(0)], names=["slot", "lang"]
                )

    placed = members.select("lang", "gram").mapInArrow(place, "slot long, lang int")
    filled = placed.groupBy("slot", F.expr("lang div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, lang % 64)")).alias("mask")
    ).toArrow()  # at most one row for each slot and 64 languages
    table = np.zeros((1 << bits, len(languages) // 64 + 1), np.uint64)
    table[filled["slot"].to_numpy(), filled["word"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64)
    return LanguageFilter(languages, table, bits)


def add_language(docs: DataFrame, model: LanguageFilter, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of n-grams that the language uses (0 to 1).

    A text that is null or has no letter is ``und`` with score 0; so is every
    text if nothing was learned. Ties go to the more common language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(columns: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for column in columns:
            found = [sent.value.decide(t) for t in column.to_pylist()]
            yield [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return add_columns(docs, FIELDS, compute, text_col)


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(5)) == 0
    docs = read_table(spark, source_dir, "documents", ["doc_id", "text", "lang"]).withColumn("held_out", held_out)
    model = learn_languages(docs.where("NOT held_out"))
    return add_language(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
