"""Quality rules whose limits follow the data.

Every document is measured once. The measures of each language and source are
summarised in mergeable quantile sketches, which give the range that is normal
there; small sources use the merged sketch of their language. A document far
outside the normal range of its own source is rejected, so that a source of
short lists or one with much markup is not judged by the prose of another.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .common import add_columns, read_table, saved, text_bytes

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters"]
FIELDS = StructType([StructField(m, LongType()) for m in MEASURES])

_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_ASCII_OTHER = bytes(c for c in range(128) if not chr(c).isalpha())
_CONTINUATION = bytes(range(0x80, 0xC0))  # all but the first byte of a UTF-8 character


def measure(text: bytes | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; all zero for null."""
    if not text:
        return (0,) * len(MEASURES)
    words = text.split()
    characters = text.translate(None, _CONTINUATION)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return (
        len(words),
        len(characters.translate(None, _SPACE)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(text) - len(text.translate(None, _UPPER)),
        len(characters.translate(None, _ASCII_OTHER)),
    )


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside windows of ``size`` words that the text holds more than once."""
    windows = list(zip(*[words[k:] for k in range(size)]))
    seen: set[tuple] = set()
    again = {w for w in windows if w in seen or seen.add(w)}
    if not again:
        return 0
    total = end = 0
    for at in compress(range(len(windows)), map(again.__contains__, windows)):
        total += at + size - max(end, at)
        end = at + size
    return total


def add_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    def compute(columns: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for column in columns:
            rows = [measure(t) for t in text_bytes(column)]
            yield [pa.array(x, pa.int64()) for x in zip(*rows)] if rows else [pa.array([], pa.int64())] * len(MEASURES)

    return add_columns(docs, FIELDS, compute, text_col)


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too short to learn from, or mostly repetition, whatever the source."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


# What is judged: a ratio of measures, and the least spread that counts as a difference.
RATIOS = {
    "symbols": ("n_symbols / n_words", 0.05),
    "duplicate_lines": ("n_dup_lines / n_words", 0.02),
    "repetition": ("n_repeat_words / n_words", 0.1),
    "capitals": ("n_upper / greatest(n_letters, 1)", 0.05),
    "word_length": ("word_chars / n_words", 0.5),
    "letters": ("-n_letters / greatest(word_chars, 1)", 0.05),
}


def adaptive_limits(measured: DataFrame, groups: Sequence[str], reach: float, min_group: int, accuracy: int) -> DataFrame:
    """The highest normal value of each ratio for every language and source.

    The limit is the third quartile plus ``reach`` times the spread of the
    middle half. Sources with fewer than ``min_group`` documents take the limits
    of their language, merged from the sketches of its sources.
    """
    language = groups[0]
    usable = measured.where(~base_failed())
    sketches = saved(
        usable.groupBy(*groups).agg(
            F.count("*").alias("n"),
            *[F.kll_sketch_agg_double(F.expr(f"double({e})"), F.lit(accuracy)).alias(r) for r, (e, _) in RATIOS.items()],
        )
    )
    merged = sketches.groupBy(F.col(language).alias("of_language")).agg(
        *[F.kll_merge_agg_double(r, F.lit(accuracy)).alias(f"all_{r}") for r in RATIOS]
    )

    def limit(ratio: str, least: float) -> Column:
        sketch = F.when(F.col("n") >= min_group, F.col(ratio)).otherwise(F.col(f"all_{ratio}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + reach * F.greatest(high - low, F.lit(least))).alias(f"max_{ratio}")

    return sketches.join(merged, F.col(language).eqNullSafe(F.col("of_language"))).select(
        *[F.col(g).alias(f"of_{k}") for k, g in enumerate(groups)], *[limit(r, least) for r, (_, least) in RATIOS.items()]
    )


def judge(
    measured: DataFrame, groups: Sequence[str] = ("lang", "source"), reach: float = 4.0, min_group: int = 200,
    accuracy: int = 800,
) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    A document is kept if it passes the base rules and none of its ratios lies
    above the limit of its language and source. Missing languages and sources
    form groups of their own. Repeated rows are judged alike.
    """
    limits = adaptive_limits(measured, groups, reach, min_group, accuracy)
    same_group = None
    for k, g in enumerate(groups):
        term = F.col(g).eqNullSafe(F.col(f"of_{k}"))
        same_group = term if same_group is None else same_group & term
    normal = F.lit(True)
    for ratio, (value, _) in RATIOS.items():
        normal = normal & F.coalesce(F.expr(f"{value.replace('/ n_words', '/ greatest(n_words, 1)')}") <= F.col(f"max_{ratio}"), F.lit(True))
    return (
        measured.join(limits, same_group, "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & normal)
        .drop(*[f"of_{k}" for k in range(len(groups))], *[f"max_{r}" for r in RATIOS])
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = read_table(spark, source_dir, "documents", ["doc_id", "text", "lang", "source"])
    measured = saved(add_measures(docs).drop("text"))
    return judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def keep_good(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents that pass the quality rules, unchanged."""
    named = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(text_col).alias("text"), "lang", "source"
    )
    verdicts = judge(add_measures(named).drop("text"), **options)
    return verdicts.where("kept").select(*[F.col("doc").getField(c).alias(c) for c in docs.columns])
