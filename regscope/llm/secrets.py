"""Secrets in documents: known formats, and values that are hard to guess.

Besides the fixed formats, every value that stands where a credential is
expected is priced: the cheapest way to spell it as words, dates, repeats,
keyboard walks and single characters gives the number of guesses that an
attacker needs. A placeholder such as ``password123`` is cheap; a real secret is
not. Words are ranked by the number of documents that use them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from .common import add_columns, read_table, saved

SPAN = StructType([
    StructField("kind", StringType()),
    StructField("start", IntegerType()),
    StructField("end", IntegerType()),
    StructField("log10_guesses", DoubleType()),
])
KINDS = ["assign", "access", "hex", "value"]

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Where a credential is expected: its name, maybe as part of a longer one (aws_secret_access_key, tokenValue), a sign
# or verb that gives it, and the value.
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code|key)|pwd|secret|token|api[_-]?key|credentials?|private[_-]?key)"""
    r"""(?:[_-][\w-]*|(?-i:[A-Z0-9])\w*)?"""
    r"""["']?[ \t]*(?:=>|:=|[:=]|[ \t]is[ \t])[ \t]*["']?([^\s"'<>,;]+)""",
    re.ASCII | re.IGNORECASE,
)
_HINTS = ("pass", "pwd", "secret", "token", "api", "credential", "private")

# Words that people put into passwords and placeholders, most common first.
COMMON_WORDS = (
    "password pass admin love secret token key user test example changeme change me your here the my qwerty "
    "letmein welcome login master hello root default demo sample dummy placeholder none null true false monkey dragon "
    "shadow sunshine princess football baseball summer winter spring autumn monday friday january june july money "
    "freedom computer internet server database mysql api access private public guest temp new old foo bar baz abc xxx"
).split()
_RANK = {w: k + 1 for k, w in enumerate(COMMON_WORDS)}
_LONGEST_WORD = 30
_WORD = rf"""(?<!\S)["'(]*(\p{{L}}{{3,{_LONGEST_WORD}}})[.,;:!?)"']*(?!\S)"""
# Rows of a keyboard; a walk goes along one of them in either direction, as it may along the alphabet.
WALKS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz"]
_NEXT = {a + b for row in WALKS for x in (row, row[::-1]) for a, b in zip(x, x[1:])}
_DATE = re.compile(r"(?:(?:19|20)\d\d([-/.]?)[01]\d\1[0-3]\d|[0-3]\d([-/.]?)[01]\d\2(?:19|20)\d\d|(?:19|20)\d\d)")
_LEET = str.maketrans("4301$5@7", "aeoissat")
_SWITCH = log10(2)  # guessing where one part ends and another starts


def _character_cost(c: str) -> float:
    return log10(10 if c.isdigit() else 26 if c.isalpha() else 33)


def ranked_words(docs: DataFrame, text_col: str = "text", frequent: int = 1_000_000) -> dict[str, int]:
    """Ranks of common words, then of the words of ``docs`` by the number of documents that use them.

    A word counts if it has at least one in ``frequent`` of all uses, so there can be no more than that many.

    Values in credential context are left out, so a secret that is copied with
    its document never becomes a word; neither do words of a single document.
    """
    plain = F.regexp_replace(text_col, f"(?i){_CONTEXT.pattern}", " ")
    used = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(plain), F.lit(_WORD), F.lit(1)))).alias("word"))
    counts = saved(used.groupBy("word").agg(F.count("*").alias("n")).where("n > 1"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = sorted(counts.where(F.col("n") >= total / frequent).collect(), key=lambda r: (-r.n, r.word))
    return {w: k + 1 for k, w in enumerate(dict.fromkeys([*COMMON_WORDS, *(r.word for r in rows)]))}


def log10_guesses(value: str, ranks: dict[str, int] = _RANK) -> float:
    """Logarithm of the guesses that the cheapest spelling of ``value`` needs."""
    low = value.lower()
    plain = low.translate(_LEET)
    dates: dict[int, list[int]] = {}
    for k in range(len(value)):
        if m := _DATE.match(value, k):
            dates.setdefault(m.end(), []).append(k)
    best = [0.0]
    walk = same = 1  # lengths of the keyboard walk and of the repeated character that end here
    for end in range(1, len(value) + 1):
        c = value[end - 1]
        cost = best[end - 1] + _character_cost(c)
        if end > 1:
            walk = walk + 1 if low[end - 2:end] in _NEXT else 1
            same = same + 1 if value[end - 2] == c else 1
        if walk > 2:
            cost = min(cost, best[end - walk] + _SWITCH + log10(2 * 36 * walk))
        if same > 2:
            cost = min(cost, best[end - same] + _SWITCH + _character_cost(c) + log10(same))
        for unit in range(2, min(16, end // 2) + 1):
            if value[end - unit:end] == value[end - 2 * unit:end - unit]:  # said again: only the number of times counts
                cost = min(cost, best[end - unit] + log10(2))
        for start in dates.get(end, ()):
            cost = min(cost, best[start] + _SWITCH + log10(365 * 100 if end - start > 4 else 100))
        for start in range(max(0, end - _LONGEST_WORD), end - 1):
            word = low[start:end]
            rank = ranks.get(word) or 2 * ranks.get(plain[start:end], 0)
            if rank:
                cost = min(cost, best[start] + _SWITCH + log10(rank * (1 if value[start:end] == word else 2)))
        best.append(cost)
    return best[-1]


def find_spans(text: str, least_guesses: float, ranks: dict[str, int] = _RANK) -> list[tuple[str, int, int, float | None]]:
    """Secrets of one text as (kind, start, end, log10 of guesses), by start, then kind."""
    found: list[tuple[str, int, int, float | None]] = []
    low = text.lower()
    if any(h in low for h in _HINTS):
        found += [("assign", *m.span(), None) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        for m in _CONTEXT.finditer(text):
            cost = log10_guesses(m[1], ranks)
            if cost >= least_guesses:
                found.append(("value", *m.span(1), cost))
    if "AKIA" in text:
        found += [("access", *m.span(), None) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]))) if len(found) > 1 else found


def find_secrets(docs: DataFrame, least_guesses: float = 10.0, text_col: str = "text") -> DataFrame:
    """Add ``secrets``: kind, place (code points, end exclusive) and guess cost of each secret.

    Kinds: ``assign`` (a named credential with its value), ``access`` (an access
    key id), ``hex`` (a long hexadecimal string) and ``value`` (a value in
    credential context that takes at least 10 to the power ``least_guesses``
    guesses). Kinds may overlap. Null and empty texts have none.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(ranked_words(docs, text_col))

    def compute(columns: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for column in columns:
            spans = [find_spans(t, least_guesses, ranks.value) if t else [] for t in column.to_pylist()]
            rows = [[dict(zip(SPAN.names, s)) for s in x] for x in spans]
            yield [pa.array(rows, _SPANS)]

    return add_columns(docs, StructType([StructField("secrets", ArrayType(SPAN))]), compute, text_col)


_SPANS = pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("log10_guesses", pa.float64()),
]))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = find_secrets(read_table(spark, source_dir, "documents", ["doc_id", "text"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s.kind != "value")
    return found.select(
        "doc_id", *[count(k) for k in KINDS[:3]], F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
        count("value"),
    )
