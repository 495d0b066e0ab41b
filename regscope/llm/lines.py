"""Removal of lines that repeat an earlier line exactly or up to a few edits.

Of two lines at most ``t`` edits apart, cut alike into ``t + 1`` segments, one
segment is the same in both and has moved by few places. So every line files its
segments under its length, and looks some of them up a few places further on.
Only lines that meet at a segment are compared, by a banded edit distance that
gives up after ``t`` edits. Everything runs as built-in DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, saved

# Rows of hashes that may be sent to every executor (16 bytes each); more are joined by a shuffle.
SENT_HASHES = 1_000_000
# Lines whose lengths differ by less than this are cut at the same places.
STEP = 8
# Groups of letters that are counted to tell lines apart cheaply.
LETTERS = ["a", "e", "i", "o", "nr", "st", "hdl", "ucm"]


def _split(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row for every line long enough to count: document, place, text and hash."""
    split = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
        F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"),
    )
    return split.where((F.length("line") >= min_chars) & F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn(
        "h", F.xxhash64("line")
    )


def _segments(least: Column, edits: int) -> list[Column]:
    """Hashes of the segments of a line, cut as one of ``least`` characters: those it files, then those it looks up.

    Some segment has no edit, at most k edits before it (if it is the k-th) and
    at most ``edits - k`` after it. It is placed from the nearer end of the line,
    where it has moved by the smaller of the two numbers. The segment is shorter
    than its share by as much, so the line in which it stands further left finds
    the other's within its own share.
    """
    share = F.floor(least / (edits + 1)).cast("int")
    filed, looked_up = [], []
    for k in range(edits + 1):
        moved = min(k, edits - k)
        start = k * share if k <= edits - k else F.length("line") - (edits + 1 - k) * share
        for shift in range(moved + 1):
            segment = F.xxhash64(least, F.lit(k), F.substring(F.col("line"), start + 1 + shift, share - moved))
            (looked_up if shift else filed).append(segment)
    return filed + looked_up


def _keys(edits: int, near_chars: int) -> Column:
    """Segments of a line under its own step of lengths, and under the one below if lines of that are near enough."""
    size = F.length("line")
    least = size - F.pmod(size - near_chars, F.lit(STEP))
    own, below = (F.array(*_segments(x, edits)) for x in (least, least - STEP))
    also_below = (size - least < edits) & (least > near_chars)
    return F.when(also_below, F.concat(own, below)).when(size >= near_chars, own)


def _chosen(df: DataFrame, wanted: DataFrame, on: str, how: str = "left_semi") -> DataFrame:
    """``df`` joined with the wanted hashes; few of them are sent to the data."""
    return df.join(F.broadcast(wanted) if wanted.count() <= SENT_HASHES else wanted, on, how)


def _letters_used() -> Column:
    """How many letters of each group the line has."""
    size = F.length("line")
    return F.struct(*[(size - F.length(F.translate("line", g, ""))).alias(f"c{k}") for k, g in enumerate(LETTERS)])


def near_earlier(lines: DataFrame, texts: DataFrame, first: DataFrame, edits: int) -> DataFrame:
    """Hashes ``h`` of all lines near an earlier line that stays, at most ``edits`` edits apart.

    ``lines`` has ``h`` and ``keys``, ``texts`` has ``h`` and ``line``, and
    ``first`` the first place of each ``h``. Lines without an earlier near line
    stay, and lines near those go. What is left was near lines that go only, and is
    judged anew in the same way; each time the earliest ones at least are settled.
    """
    n_filed = edits + 1
    n_keys = n_filed + sum(min(k, edits - k) for k in range(n_filed))
    spread = lines.select("h", F.posexplode("keys").alias("k", "key"))
    shared = saved(
        spread.groupBy("key").agg(F.min("h").alias("low"), F.max("h").alias("high")).where("low <> high").select("key")
    )
    met = saved(_chosen(spread, shared, "key").select("key", "h", (F.col("k") % n_keys < n_filed).alias("filed")).distinct())
    wanted = saved(met.select("h").distinct())
    known = _chosen(texts.select("h", "line"), wanted, "h").distinct().withColumn("used", _letters_used())
    placed = saved(met.join(known.join(first.select("h", "first"), "h"), "h"))
    # An edit changes at most two letter counts by one, which rules out most lines that
    # differ by a word before their texts are compared. The first near line found settles it.
    apart = sum((F.abs(F.col(f"a.used.c{k}") - F.col(f"b.used.c{k}")) for k in range(len(LETTERS))), F.lit(0))
    near = (
        (F.col("a.key") == F.col("b.key")) & (F.col("a.first") < F.col("b.first")) & (F.col("a.filed") | F.col("b.filed"))
        & (apart <= 2 * edits) & (F.levenshtein("a.line", "b.line", edits) >= 0)
    )

    def near_to(later: DataFrame, earlier: DataFrame) -> DataFrame:
        return saved(later.alias("b").join(earlier.alias("a"), near, "left_semi").select("h").distinct())

    gone, left = [], placed
    while not (open_ones := near_to(left, left)).isEmpty():
        undecided = left.join(open_ones, "h", "left_semi")
        gone.append(near_to(undecided, left.join(open_ones, "h", "left_anti")))
        left = saved(undecided.join(gone[-1], "h", "left_anti"))
    return reduce(DataFrame.unionByName, gone, open_ones)


def repeated_lines(
    docs: DataFrame, edits: int = 2, min_chars: int = 10, near_chars: int = 30,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Places of all lines that repeat an earlier one: ``(id, text_hash, line_no)``.

    Lines are ordered by document id, then by place. A line goes if the same
    line, or one at most ``edits`` edits apart that stays itself, comes first
    anywhere in the table. So every line that goes is near one that stays, and of a
    chain of small changes more than its start is kept. Lines under ``near_chars`` characters have segments too short to tell
    anything and match only exactly. Lines under ``min_chars`` characters or
    without a word always stay, and null texts have no lines. Rows with the same
    id and text are one document; ``text_hash`` tells apart different texts
    under one id.
    """
    texts = _split(docs, id_col, text_col, min_chars)
    lines = saved(texts.select("id", "text_hash", "line_no", "h", _keys(edits, near_chars).alias("keys")))
    first = saved(
        lines.groupBy("h").agg(F.min(F.struct("id", "text_hash", "line_no")).alias("first"), F.count("*").alias("n"))
    )
    near = near_earlier(lines, texts, first, edits).withColumn("near", F.lit(True))
    repeated = saved(
        first.join(near, "h", "left").where("near OR n > 1")
        .select("h", F.when(F.col("near"), F.lit(None)).otherwise(F.col("first")).alias("stays"))
    )
    found = lines.select("h", F.struct("id", "text_hash", "line_no").alias("place"))
    return _chosen(found, repeated, "h", "inner").where("stays IS NULL OR place <> stays").select("place.*")


def _removed_by_document(docs: DataFrame, id_col: str, text_col: str, **options) -> DataFrame:
    repeated = repeated_lines(docs, id_col=id_col, text_col=text_col, **options)
    return repeated.groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))


def _with_removed(docs: DataFrame, id_col: str, text_col: str, **options) -> DataFrame:
    removed = _removed_by_document(docs, id_col, text_col, **options)
    same = F.col(id_col).eqNullSafe(F.col("id")) & (F.xxhash64(text_col) == F.col("text_hash"))
    return docs.join(removed, same, "left").drop("id", "text_hash")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without their repeated lines; those of which no word is left go.

    Other columns stay as they are. Takes the options of ``repeated_lines``.
    """
    row = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
    )
    found = _with_removed(row, "doc_id", "text", **options)
    rest = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(
        F.array_join(
            F.filter(F.split("text", "\n"), lambda _, k: ~F.array_contains(F.col("removed_lines"), k)), "\n"
        )
    )
    kept = found.withColumn("rest", rest).where(
        "removed_lines IS NULL OR " + r"rest RLIKE '[^\\x20\\x09-\\x0D]'"
    )
    return kept.select(
        *[F.col("rest" if c == text_col else f"doc.{c}").alias(c) for c in docs.columns]
    )


def repeated_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, how many lines it has and which repeat an earlier line of the corpus."""
    docs = read_table(spark, source_dir, "documents", ["doc_id", "text"])
    removed = _removed_by_document(docs, "doc_id", "text")
    listed = docs.select(
        "doc_id", F.xxhash64("text").alias("h"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines")
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("h") == F.col("text_hash"))
    return listed.join(removed, same, "left").select(
        "doc_id", "n_lines", F.greatest(F.size("removed_lines"), F.lit(0)).alias("n_removed"), "removed_lines"
    )
