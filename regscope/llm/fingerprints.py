"""Near-duplicate documents by SimHash.

Fingerprints within a few bits of each other are found without comparing all
of them: every fingerprint is mapped to the bit counts of its 2-bit segments,
and since a differing bit changes those counts by at most one, the Manhattan
distance of two count vectors is never above the bit distance. The vectors are
cut into groups of segments; near vectors agree in at least three groups, so a
join on each choice of three groups (one grid each) meets every near pair. The
distance of the vectors then rules out most pairs, and the bit distance
decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .common import add_columns, components, read_table, saved, text_bytes

FINGERPRINT = "simhash_bits"
SEED = 42  # of the shingle hash


def simhash(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash over word shingles, each occurrence counted; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    size = min(shingle, len(words))
    starts = (ends - lengths + 1)[: len(words) - size + 1].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, hashes.size, 16_384):
        bits = np.unpackbits(hashes[k:k + 16_384].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    kept = np.packbits(2 * ones > hashes.size, bitorder="little")
    return int(kept.view(np.int64)[0])


def add_fingerprints(docs: DataFrame, shingle: int = 3, text_col: str = "text") -> DataFrame:
    """Add the SimHash of the text as a signed 64-bit column."""
    def compute(columns: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for column in columns:
            yield [pa.array([simhash(t, shingle) for t in text_bytes(column)], pa.int64())]

    return add_columns(docs, StructType([StructField(FINGERPRINT, LongType())]), compute, text_col)


def _popcounts(bits: str) -> str:
    """Set bits of each 2-bit segment, in unary (00, 01, 11), so that the Manhattan
    distance of two vectors is the number of differing bits."""
    low = "6148914691236517205L"  # 01 in every segment
    either, both = f"(({bits} | shiftrightunsigned({bits}, 1)) & {low})", f"({bits} & shiftrightunsigned({bits}, 1) & {low})"
    return f"({either} | shiftleft({both}, 1))"


def _grids(max_bits: int) -> list[int]:
    """Masks over the count vector: three of ``max_bits + 3`` groups of segments each."""
    groups = np.array_split(np.arange(32), max_bits + 3)
    masks = [sum(3 << (2 * int(s)) for s in g) for g in groups]
    return [int(np.uint64(a | b | c).view(np.int64)) for a, b, c in combinations(masks, 3)]


def near_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs ``(a, b)``, a < b, of distinct fingerprints at most ``max_bits`` apart."""
    grids = F.array(*[F.struct(F.lit(k).alias("grid"), F.lit(m).alias("mask")) for k, m in enumerate(_grids(max_bits))])
    placed = (
        prints.select(F.col(FINGERPRINT).alias("f")).distinct()
        .withColumn("counts", F.expr(_popcounts("f")))
        .select("f", "counts", F.explode(grids).alias("g"))
        .select("f", "counts", "g.grid", F.expr("counts & g.mask").alias("cell"))
    )
    a, b = placed.alias("a"), placed.alias("b")
    near = (
        (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell")) & (F.col("a.f") < F.col("b.f"))
        & F.expr(f"bit_count(a.counts ^ b.counts) <= {max_bits}")
        & F.expr(f"bit_count(a.f ^ b.f) <= {max_bits}")
    )
    return a.join(b, near).select(F.col("a.f").alias("a"), F.col("b.f").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document: ``(id, simhash_bits, component_id)``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links. Null, empty
    and wordless texts have fingerprint zero and are linked like any others.
    Rows without an id are listed with the group they fall in but never name it
    (a group of such rows only has a null ``component_id``). Copies are joined
    by their fingerprint first, so a large group of them costs one node.
    """
    prints = saved(add_fingerprints(docs.select(F.col(id_col), F.col(text_col)), shingle, text_col).drop(text_col))
    nodes = saved(prints.groupBy(FINGERPRINT).agg(F.min(id_col).alias("first_id")))
    roots = components(near_fingerprints(nodes, max_bits))
    linked = nodes.join(roots, F.col(FINGERPRINT) == F.col("node")).select(FINGERPRINT, "root", "first_id")
    least = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    grouped = linked.join(least, "root").select(F.col(FINGERPRINT).alias("f"), "group_id")
    named = saved(
        nodes.join(grouped, F.col(FINGERPRINT) == F.col("f"), "left")
        .select(F.col(FINGERPRINT).alias("f"), F.coalesce("group_id", "first_id").alias("component_id"))
    )
    return prints.join(named, F.col(FINGERPRINT) == F.col("f")).select(id_col, FINGERPRINT, "component_id")


def keep_one_of_each_group(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Of every near-duplicate group the document with the smallest id, unchanged.

    Repeated rows of the kept document count as one. Rows without an id cannot
    be told apart from each other and all stay.
    """
    groups = near_duplicate_groups(docs.where(F.col(id_col).isNotNull()), shingle, max_bits, id_col, text_col)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    chosen = docs.join(kept, id_col, "left_semi").dropDuplicates([id_col])
    return chosen.unionByName(docs.where(F.col(id_col).isNull()))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents", ["doc_id", "text"]))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex(FINGERPRINT)), 16, "0").alias("fingerprint"), "component_id"
    )
