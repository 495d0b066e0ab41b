"""Benchmark decontamination with suffix arrays over the training text.

Every task turns the documents it holds into shards of bounded size, sorts the
shard's word suffixes, and finds each benchmark suffix in them by binary
search. The range of equal prefixes gives all verbatim occurrences with their
places; occurrences on one diagonal join into the longest match. Documents
never leave their task: only the benchmark, in blocks of bounded size, is sent
around.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from .common import add_columns, read_table, text_bytes

MATCH = StructType([
    StructField("item_id", StringType()),
    StructField("item_word", IntegerType()),
    StructField("doc_word", IntegerType()),
    StructField("n_words", IntegerType()),
])
FIELDS = StructType([
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("item_ids", ArrayType(StringType())),
    StructField("matches", ArrayType(MATCH)),
])

# Lower-cases A-Z and blanks every other ASCII character that is not a letter or digit.
_WORD_BYTES = bytes(
    c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
    for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


class Block:
    """Benchmark items prepared for searching: word numbers and all their windows."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.ids, owners, starts, lengths, rows = [], [], [], [], []
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            size = min(window, len(words))
            for k in range(len(words) - size + 1 if words else 0):
                owners.append(len(self.ids))
                starts.append(k)
                lengths.append(size)
                rows.append(words[k:k + size] + [0] * (window - size))
            self.ids.append(item_id)
        self.owner, self.start, self.length = (np.array(x, np.int64) for x in (owners, starts, lengths))
        self.windows = np.array(rows, np.int64).reshape(-1, window)

    def encode(self, words: list[bytes]) -> np.ndarray:
        number = self.numbers.get
        return np.fromiter((number(w, 0) for w in words), np.int32, len(words))


def suffix_array(words: np.ndarray, depth: int, shortest: int) -> np.ndarray:
    """Places of the suffixes of ``words``, sorted by their first ``depth`` words.

    Zeros are words that no benchmark item has. Runs of other words shorter
    than ``shortest`` cannot hold a window and are left out whole.
    """
    gaps = np.concatenate([[-1], np.flatnonzero(words == 0), [words.size]])
    at = np.flatnonzero(words)
    after = np.searchsorted(gaps, at)
    at = at[gaps[after] - gaps[after - 1] > shortest]
    rank = np.zeros(words.size + depth, np.int64)
    rank[at] = words[at]
    width = 1
    while at.size and width < depth:
        step = min(width, depth - width)
        pairs = rank[at] * (int(rank.max()) + 1) + rank[at + step]
        rank[at] = np.unique(pairs, return_inverse=True)[1] + 1
        width += step
    return at[np.argsort(rank[at], kind="stable")]


def search(words: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """All verbatim occurrences of the block's windows: (window number, place)."""
    depth = block.windows.shape[1]
    if not len(block.windows):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    order = suffix_array(words, depth, int(block.length.min()))
    padded = np.concatenate([words, np.zeros(depth, words.dtype)])

    def bound(after_equal: bool) -> np.ndarray:
        low = np.zeros(len(block.windows), np.int64)
        high = np.full(len(block.windows), order.size, np.int64)
        while (open_ := low < high).any():
            middle = np.where(open_, (low + high) // 2, 0)
            place, sign = order[middle], np.zeros(len(low), np.int64)
            for k in range(depth):
                differs = np.sign(padded[place + k] - block.windows[:, k])
                sign = np.where((sign == 0) & (k < block.length), differs, sign)
            right = open_ & ((sign < 0) | (after_equal & (sign == 0)))
            low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
        return low

    if not order.size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    first, last = bound(False), bound(True)
    counts = last - first
    window = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return window, order[np.repeat(first, counts) + within]


def longest_matches(block: Block, window: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, str, int, int]]:
    """Windows that follow one another on one diagonal, joined: (place, item, item word, words)."""
    start, owner = block.start[window], block.owner[window]
    order = np.lexsort((start, place - start, owner))
    start, owner, place, size = start[order], owner[order], place[order], block.length[window][order]
    if not start.size:
        return
    new = np.ones(start.size, bool)
    new[1:] = (np.diff(owner) != 0) | (np.diff(start) != 1) | (np.diff(place) != 1)
    heads = np.flatnonzero(new)
    runs = np.diff(np.append(heads, start.size))
    for h, n in zip(heads.tolist(), runs.tolist()):
        yield int(place[h]), block.ids[owner[h]], int(start[h]), int(size[h]) + n - 1


def _scan_shard(docs: list[list[np.ndarray]], blocks: list[Block]) -> list[tuple[int, list[dict]]]:
    """For each document of a shard: words hit and longest matches, over all blocks."""
    sizes = np.array([d[0].size for d in docs], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1  # a zero stands between documents
    change = np.zeros(int((sizes + 1).sum()) + 1, np.int64)
    found: list[list[dict]] = [[] for _ in docs]
    for b, block in enumerate(blocks):
        words = np.zeros(change.size - 1, np.int32)
        for doc, at in zip(docs, starts.tolist()):
            words[at:at + doc[b].size] = doc[b]
        window, place = search(words, block)
        for at, item, item_word, n in longest_matches(block, window, place):
            change[at] += 1
            change[at + n] -= 1
            doc = int(np.searchsorted(starts, at, "right")) - 1
            # An empty document shares no place with its successor, so the last start at or before is right.
            found[doc].append({"item_id": item, "item_word": item_word, "doc_word": at - int(starts[doc]), "n_words": n})
    hit = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
    return [(int(hit[s + n] - hit[s]), f) for s, n, f in zip(starts, sizes, found)]


def benchmark_blocks(benchmark: DataFrame, window: int, block_bytes: int, id_col: str, text_col: str) -> list:
    """The benchmark as broadcast blocks of about ``block_bytes`` of text each."""
    items = benchmark.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text")
    ).where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + int(total) // block_bytes
    context = benchmark.sparkSession.sparkContext
    out = []
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == k).collect()
        out.append(context.broadcast(Block(sorted((r.id, r.text.encode()) for r in rows), window)))
    return out


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shard_words: int = 1_000_000,
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """Add to each document the verbatim benchmark passages it holds.

    A passage is ``window`` consecutive words of an item; an item with fewer
    words is one passage as a whole. Adds ``n_words``, ``n_hit`` (words inside
    any passage), ``item_ids`` (sorted) and ``matches`` (longest verbatim
    matches with their places). Null and wordless texts have no words and no
    matches; so has every document if the benchmark is empty. Repeated rows are
    judged each for itself.
    """
    sent = benchmark_blocks(benchmark, window, block_bytes, item_id_col, item_text_col)

    def compute(columns: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        blocks = [b.value for b in sent]
        for column in columns:
            results: list[tuple[int, list[dict]]] = []
            shard: list[list[np.ndarray]] = []
            n_words, held = [], 0
            for text in text_bytes(column):
                words = words_of(text) if text else []
                n_words.append(len(words))
                shard.append([b.encode(words) for b in blocks])
                held += len(words)
                if held >= shard_words:
                    results += _scan_shard(shard, blocks)
                    shard, held = [], 0
            if shard:
                results += _scan_shard(shard, blocks)
            yield [
                pa.array(n_words, pa.int64()),
                pa.array([r[0] for r in results], pa.int64()),
                pa.array([sorted({m["item_id"] for m in r[1]}) for r in results], pa.list_(pa.string())),
                pa.array([r[1] for r in results], _MATCHES),
            ]

    return add_columns(docs, FIELDS, compute, text_col)


_MATCHES = pa.list_(pa.struct([
    ("item_id", pa.string()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32()),
]))


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the share of it that repeats benchmark items word for word."""
    found = find_contamination(
        read_table(spark, source_dir, "documents", ["doc_id", "text"]),
        read_table(spark, source_dir, "benchmark", ["item_id", "text"]),
    )
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "matches",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged."""
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("text"))
    clean = find_contamination(named, benchmark, **options).where("n_hit = 0")
    return clean.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns])
