"""Spelling variants: rare words grouped under the frequent word they are one edit away from.

Words are compared through an index of variable-length grams. A gram starts at
every letter of a word and ends as soon as few words hold it, so common letter
runs give long grams and rare ones short grams. Whether a gram ends depends on its own
letters only. One edit therefore affects no grams but those that cover its place,
and a word shares all its other grams with the edited word.

For each place that an edit can have, the lists of all unaffected grams are merged
at once: the word is filed under what these grams spell. Words that meet are then
verified. Nearly the whole word is known there, so the lists stay short
however many words there are, and no list has to be cut.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, saved, text_bytes

LETTER = "[a-zÀ-ÿ]"
END = "\n"  # stands behind every word, so that grams know where it ends


def runs_of_letters(text: str, shortest: int, step: int = 1 << 20) -> Counter[str]:
    """The whole runs of at least ``shortest`` letters in ``text``.

    They are read in steps that end with a run, so that long texts need no long lists.
    """
    found, at, run, rest = Counter(), 0, re.compile(f"{LETTER}{{{shortest},}}"), re.compile(f"{LETTER}*")
    while at < len(text):
        end = rest.match(text, min(at + step, len(text))).end()
        found.update(run.findall(text, at, end))
        at = end
    return found


def word_counts(docs: DataFrame, key: str, text: str, shortest: int, least: int, held: int = 200_000) -> DataFrame:
    """Words of at least ``shortest`` letters and how often all texts together hold them (word, n).

    To play through misspellings, a run lacks one letter in one of 199 documents,
    chosen by a checksum of document and run.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                seed = crc32(f"{name or ''}:".encode())
                for word, n in runs_of_letters((content or b"").lower().decode(), shortest).items():  # bytes lower A-Z only
                    h = crc32(word.encode(), seed)
                    if h % 199 == 0:
                        cut = h % len(word)
                        word = word[:cut] + word[cut + 1:]
                    total[word] += n
                if len(total) > held:
                    yield counted()
                    total.clear()
        yield counted()

    words = docs.select(F.col(key).cast("string"), text).mapInArrow(run, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where((F.col("n") >= least) & (F.length("word") >= shortest))


def common_grams(words: DataFrame, longest: int, share: int) -> dict[str, int]:
    """Runs of 2 to ``longest`` letters that make up over one in ``share`` of all runs of their length.

    There are fewer than ``share`` of each length, whatever the number of words.
    """
    whole = F.concat("word", F.lit(END))
    places = F.sequence(F.lit(1), F.length("word"))
    grams = words.select(F.explode(F.flatten(F.transform(places, lambda at: F.array(
        *[F.substring(whole, at, F.lit(size)) for size in range(2, longest + 1)]
    )))).alias("gram")).groupBy("gram").count()
    grams = saved(grams)
    total = grams.agg(F.sum("count")).first()[0] or 0
    return dict(grams.where(F.col("count") * share * (longest - 1) > total).collect())


def gram_ends(word: str, common: dict[str, int], longest: int) -> list[int]:
    """Where the gram that starts at each letter of ``word`` ends."""
    whole, ends = word + END, []
    for start in range(len(word)):
        end = start + 2
        while end < len(whole) and end - start < longest and whole[start:end] in common:
            end += 1
        ends.append(end)
    return ends


def filed_under(word: str, common: dict[str, int], longest: int) -> set[str]:
    """The merged lists in which ``word`` meets every word that is one edit away.

    The grams that an edit at one place leaves spell the text up to the last of
    them that ends before the place, and all text behind it. An edit either takes or
    replaces a letter there, or puts one in.
    """
    ends, whole = set(gram_ends(word, common, longest)), word + END
    lists, known = set(), 0
    for place in range(len(whole)):
        known = place if place in ends else known
        before = whole[:known] + " "
        lists.add(before + whole[place:])
        if place < len(word):
            lists.add(before + whole[place + 1:])
    return lists


def near_words(words: DataFrame, longest: int = 3, share: int = 10_000) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced letter turns into each other: (word, near), both ways."""
    common = common_grams(words, longest, share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(part, word) for word in batch.column(0).to_pylist() for part in filed_under(word, common, longest)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], names=["list", "word"])

    filed = words.select("word").mapInArrow(run, "list string, word string").select(F.xxhash64("list").alias("list"), "word")
    filed = saved(filed)
    other = filed.select("list", F.col("word").alias("near"))
    pairs = filed.join(other, "list").where("word < near").where(F.levenshtein("word", "near", 1) == 1)
    pairs = saved(pairs.select("word", "near").distinct())
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follows (word, form) to the form that has none itself: (word, root). Chains halve with each step."""
    now = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        now = joined.select("word", "root")
        if joined.where("next IS NOT NULL").isEmpty():
            return now


def spelling_variants(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 6, least: int = 5, ratio: int = 5,
) -> DataFrame:
    """Every word of at least ``shortest`` letters and ``least`` uses, with the spelling it is a variant of.

    ``form`` is the near word with the most uses (of equals, the first in order), if
    it has ``ratio`` times as many; ``root`` follows forms to the last. ``n_near``
    counts near words. Null and empty texts hold no words, repeated rows count as
    often as they occur, an empty table gives no rows, further columns play no part.
    """
    words = saved(word_counts(docs, key, text, shortest, least))
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    judged = words.join(best, "word", "left").select("word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    kept = F.col("form_n") >= ratio * F.col("n")
    judged = saved(judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(kept, F.col("form")).alias("form"), F.when(kept, F.col("form_n")).alias("form_n"),
    ))
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(read_table(spark, source_dir, "documents", ["doc_id", "text"]))
