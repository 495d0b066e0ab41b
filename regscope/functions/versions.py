"""Platform version ranges: which platform majors a declared range admits.

A range is a set of alternatives separated by ``||``; each alternative is a
space-separated list of comparators that must all hold. Comparators use
``=``, ``<``, ``<=``, ``>``, ``>=`` (none means ``=``), ``~`` (same minor) and
``^`` (same major). Partial versions and ``N.x`` stand for the whole span they
name (``3.x`` and ``3`` both mean ``>=3.0.0 <4.0.0``); ``*`` admits every
version; ``A - B`` is an inclusive span. A range that does not parse gives
NULL for every probe.

Every comparator is reduced to a half-open interval ``[low, high)`` of ranks
(see ``version_rank``), which Spark compares field by field, so a version is
admitted when some alternative holds all of its intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Probe versions: platform major N is supported when the range admits N.99.99;
# 99.99.99 stands for an unbounded future release.
PLATFORM_PROBES = {
    "2x": (2, 99, 99),
    "3x": (3, 99, 99),
    "4x": (4, 99, 99),
    "5x": (5, 99, 99),
    "6x": (6, 99, 99),
    "99x": (99, 99, 99),
}

COMPARATOR = (
    r"^(<=|>=|<|>|=|~|\^)?v?(\d+|[xX*])(?:\.(\d+|[xX*]))?(?:\.(\d+|[xX*]))?"
    r"(?:-([0-9A-Za-z.-]+))?(?:\+[0-9A-Za-z.-]+)?$"
)
_NUMBER = r"(0|[1-9]\d*)"
_IDENTIFIER = r"(?:0|[1-9]\d*|\d*[A-Za-z-][0-9A-Za-z-]*)"
SEMANTIC_VERSION = (
    rf"^{_NUMBER}\.{_NUMBER}\.{_NUMBER}(?:-({_IDENTIFIER}(?:\.{_IDENTIFIER})*))?(?:\+[0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*)?$"
)
_INFINITY = 10**15
_RELEASE = "~"  # sorts after every pre-release


def _v(a, b, c, pre=_RELEASE) -> Column:
    numbers = [x if isinstance(x, Column) else F.lit(x).cast("bigint") for x in (a, b, c)]
    pre = pre if isinstance(pre, Column) else F.lit(pre)
    return F.struct(*[x.alias(n) for x, n in zip([*numbers, pre], ("major", "minor", "patch", "pre"))])


def _pre_rank(text: Column) -> Column:
    """Text that sorts as pre-release identifiers rank: numbers by value and below words, fewer below more."""
    def rank(i: Column) -> Column:
        number = F.concat(F.lit("0"), F.lpad(F.length(i).cast("string"), 4, "0"), i)
        return F.when(i.rlike(r"^\d+$"), number).otherwise(F.concat(F.lit("1"), i))

    return F.when(text == "", F.lit(_RELEASE)).otherwise(F.array_join(F.transform(F.split(text, r"\."), rank), " "))


def version_rank(version: Column) -> Column:
    """A struct that orders versions as Semantic Versioning does; NULL for text that is no such version."""
    numbers = [F.regexp_extract(version, SEMANTIC_VERSION, i).try_cast("bigint") for i in (1, 2, 3)]
    ranked = _v(*numbers, _pre_rank(F.regexp_extract(version, SEMANTIC_VERSION, 4)))
    return F.when(version.rlike(SEMANTIC_VERSION), ranked)


def _parts(c: Column) -> Column:
    """struct(valid, op, a, b, c, pre) for one comparator without inner spaces;
    a/b/c are the numeric components, NULL where absent or a wildcard."""
    return F.struct(
        c.rlike(COMPARATOR).alias("valid"),
        F.regexp_extract(c, COMPARATOR, 1).alias("op"),
        *[F.regexp_extract(c, COMPARATOR, i).try_cast("bigint").alias(n) for i, n in ((2, "a"), (3, "b"), (4, "c"))],
        _pre_rank(F.regexp_extract(c, COMPARATOR, 5)).alias("pre"),
    )


def _interval(p: Column) -> Column:
    """struct(valid, low, high): the half-open interval a comparator admits."""
    op, a, b, c = p["op"], p["a"], p["b"], p["c"]
    zero = _v(0, 0, 0)
    inf = _v(_INFINITY, 0, 0)
    n0, n1, n2 = a.isNull(), b.isNull(), c.isNull()
    low = F.when(n0, zero).when(n1, _v(a, 0, 0)).when(n2, _v(a, b, 0)).otherwise(_v(a, b, c, p["pre"]))
    high = (
        F.when(n0, inf)
        .when(n1, _v(a + 1, 0, 0))
        .when(n2, _v(a, b + 1, 0))
        .otherwise(_v(a, b, c, F.concat(p["pre"], F.lit(" "))))  # just above the version itself
    )
    tilde_high = F.when(n0, inf).when(n1, _v(a + 1, 0, 0)).otherwise(_v(a, b + 1, 0))
    caret_high = F.when(n0, inf).otherwise(_v(a + 1, 0, 0))
    lower = F.when(op == ">", high).when(op.isin("<", "<="), zero).otherwise(low)
    upper = (
        F.when(op.isin(">=", ">"), inf)
        .when(op == "<", low)
        .when(op == "~", tilde_high)
        .when(op == "^", caret_high)
        .otherwise(high)
    )
    return F.struct(p["valid"].alias("valid"), lower.alias("low"), upper.alias("high"))


def _comparators(alt: Column) -> Column:
    s = F.trim(alt)
    s = F.regexp_replace(s, r"(<=|>=|<|>|=|~|\^)\s+", "$1")
    s = F.regexp_replace(s, r"^(\S+)\s+-\s+(\S+)$", ">=$1 <=$2")
    s = F.when(s == "", F.lit("*")).otherwise(s)
    return F.split(s, r"\s+")


def parse_range(range_col: Column) -> Column:
    """array<array<struct(valid, low, high)>>: the range's alternatives, each
    a list of intervals; NULL for a NULL range."""
    texts = F.transform(F.split(range_col, r"\|\|"), _comparators)
    parts = F.transform(texts, lambda cs: F.transform(cs, _parts))
    return F.transform(parts, lambda ps: F.transform(ps, _interval))


def admits(parsed: Column, probe: tuple[int, int, int] | Column) -> Column:
    """Whether a parsed range admits ``probe``, a release or a rank; NULL if the range is NULL or unparsable."""
    valid = F.forall(parsed, lambda cs: F.forall(cs, lambda i: i["valid"]))
    v = probe if isinstance(probe, Column) else _v(*probe)
    hit = F.exists(parsed, lambda cs: F.forall(cs, lambda i: (i["low"] <= v) & (v < i["high"])))
    return F.when(parsed.isNull() | ~valid, F.lit(None).cast("boolean")).otherwise(hit)


def range_admits(range_col: Column, probe: tuple[int, int, int]) -> Column:
    """Whether a range text admits ``probe``; NULL for a NULL or unparsable range."""
    return admits(parse_range(range_col), probe)


def with_platform_flags(df: DataFrame, range_name: str = "platform_range", prefix: str = "platform_") -> DataFrame:
    """Add the six platform_* flags for the range column ``range_name``.

    The range is parsed once per row in its own projection; the flags then
    only walk the parsed intervals.
    """
    parsed = df.withColumn("_parsed_range", parse_range(F.col(range_name)))
    flags = [admits(F.col("_parsed_range"), p).alias(f"{prefix}{k}") for k, p in PLATFORM_PROBES.items()]
    return parsed.select(*[F.col(c) for c in df.columns], *flags)
