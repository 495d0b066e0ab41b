"""Passages that documents share, with small differences allowed.

Each text gives seeds: hashes of word runs, one from every window, so that any
verbatim run longer than a window yields the same seed in both texts. Texts that
share passages are found in three ways:

- By seed, every text is compared with the two that have the lowest and the highest
  text hash. Three seeds in a row count as a seed too.
- By runs of the full length of a passage, every text is linked to the lowest one that
  holds the same run, so texts with a verbatim passage in common always meet there.
- By changed places: where texts have the same two seeds but not the same words from one to
  the other, they hold two versions of one stretch. Every version is compared with the first
  one, and those that share no whole passage with it with a few others. Versions that are
  still alone are compared with all that have enough words beside the stretch in common.
  Versions that share a passage with one of the same few are linked through it.

The shared seeds of two texts are chained: a Fenwick tree finds the best sequence that
runs forward in both, less a cost for gaps. The words around and between the seeds of a
chain are then aligned, which gives the ends of the passage and how similar its two versions are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegerType

from .common import free_shuffles, read_table, saved

GAP_COST = 0.1  # for each word between two seeds, in either text
# Texts whose places of interest may be sent to every executor; more are joined by a shuffle.
SENT_TEXTS = 100_000
SENT_HASHES = 1_000_000
FILTER_BITS = 27  # 16 MB
OTHERS = 4  # versions that those unlike the first one are compared with before all others


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2 ** 64."""
    global _known_powers
    if _known_powers[0].size < size:
        bases = (_BASE, pow(_BASE, -1, 1 << 64))
        _known_powers = tuple(
            np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * size, b, np.uint64)]), dtype=np.uint64) for b in bases
        )
    return _known_powers[0][:size], _known_powers[1][:size]


_BASE = 0x9E3779B97F4A7C15
_known_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))
_PLACE = np.uint64((1 << 20) - 1)


def run_hashes(parts: list[bytes], *sizes: int) -> list[np.ndarray]:
    """Hashes of all runs of so many words, for each of ``sizes``, by the place of the first word."""
    if len(parts) < min(sizes):
        return [np.empty(0, np.uint64) for _ in sizes]
    starts, ends, hashed = _hasher(parts)
    return [hashed(starts[: max(0, len(parts) - words + 1)], ends[words - 1:]) for words in sizes]


def _hasher(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Where each word starts and ends, and what hashes the text between such places."""
    data = np.frombuffer(b" ".join(parts), np.uint8)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    ends = np.cumsum(lengths) - 1
    power, back = _powers(data.size + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * power[:-1], dtype=np.uint64)])

    def hashed(first: np.ndarray, end: np.ndarray) -> np.ndarray:
        runs = (sums[end] - sums[first]) * back[first]
        return (runs ^ (runs >> np.uint64(32))) * np.uint64(_BASE)

    return ends - lengths + 1, ends, hashed


def lowest(runs: np.ndarray, window: int) -> np.ndarray:
    """Places of the lowest run hash of each window; the last of equals."""
    if not runs.size:
        return np.empty(0, np.int64)
    # The place goes into the low bits, which makes the last of equal runs the lowest.
    low = (runs & ~_PLACE) | (~np.arange(runs.size, dtype=np.uint64) & _PLACE)
    width = 1
    while width < min(window, runs.size):
        step = min(width, min(window, runs.size) - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    first = np.arange(low.size, dtype=np.uint64)
    places = (first + (((~low & _PLACE) - first) & _PLACE)).astype(np.int64)  # these never go back
    return places[np.concatenate([[True], places[1:] != places[:-1]])]


def seeds(text: bytes, words: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and word places of the lowest run hash of each window.

    Where a text says the same few words over and over, every window has the same
    lowest run. Only the first and the last of such equal seeds in a row are given.
    """
    runs, = run_hashes(text.lower().split(), words)
    return _picked(runs, window)


def _picked(runs: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    places = lowest(runs, window)
    h = runs[places]
    ends = np.ones(h.size, bool)
    ends[1:-1] = (h[1:-1] != h[:-2]) | (h[1:-1] != h[2:])
    return h[ends], places[ends]


def stretches(h: np.ndarray, at: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal hashes at most ``reach`` places apart as one: the hash, its first and its last place."""
    order = np.argsort(h, kind="stable")
    h, at = h[order], at[order]
    new = np.ones(h.size + 1, bool)  # also marks the end
    new[1:-1] = (h[1:] != h[:-1]) | (at[1:] - at[:-1] > reach)
    return h[new[:-1]], at[new[:-1]], at[new[1:]]


def long_runs(
    text: bytes, marked: np.ndarray, words: int, window: int, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``min_words`` words that another text may hold, and their first and last word places.

    A run that comes again before it has ended, as in a text that repeats a few
    words over and over, is given once, from its first place to its last.

    The windows within such a run pick the same seeds in both texts, one after
    the other: the first among its first ``window`` places, the last among its
    last. So the run lies around seeds in a row that are all marked as shared.
    """
    runs, whole = run_hashes(text.lower().split(), words, min_words)
    at = lowest(runs, window)
    wanted = np.zeros(whole.size + 1, np.int64)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], _held(marked, runs[at]), [False]]).astype(np.int8)))
    for first, last in zip(at[edges[::2]], at[edges[1::2] - 1]):
        start, end = max(0, first - window + 1), min(whole.size, last - (min_words - words + 1 - window) + 1)
        if start < end:
            wanted[start] += 1
            wanted[end] -= 1
    places = np.flatnonzero(np.cumsum(wanted[:-1]))
    return stretches(whole[places], places, min_words)


def framed(text: bytes, marked: np.ndarray, words: int, window: int, min_words: int) -> tuple[np.ndarray, ...]:
    """Every stretch of up to ``min_words`` words from one seed to another that other texts may hold too.

    Gives a hash of its two seeds, their places, a hash of the stretch and one of all the words
    that a run of ``min_words`` words around it can reach. Texts that agree in the
    first hash and differ in the second hold two versions of one stretch.
    """
    none = np.empty(0, np.int64)
    parts = text.lower().split()
    if len(parts) < min_words:
        return none.view(np.uint64), none, none, none, none
    starts, ends, hashed = _hasher(parts)
    h, at = _picked(hashed(starts[: len(parts) - words + 1], ends[words - 1:]), window)
    kept = _held(marked, h)
    h, at = h[kept], at[kept]
    first, last = [none], [none]
    for step in range(1, h.size):
        near = np.flatnonzero(at[step:] - at[:-step] <= min_words - words)
        if not near.size:
            break
        first.append(near)
        last.append(near + step)
    i, j = np.concatenate(first), np.concatenate(last)
    reach = np.maximum(0, at[j] + words - min_words), np.minimum(len(parts), at[i] + min_words)
    odd = np.uint64(_BASE)
    return (
        (h[i] * odd + h[j]) * odd, at[i], at[j],
        hashed(starts[at[i]], ends[at[j] + words - 1]).view(np.int64), hashed(starts[reach[0]], ends[reach[1] - 1]).view(np.int64),
    )


def with_longer(h: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seeds, and at the middle one of every three in a row a seed for all of them."""
    odd = np.uint64(_BASE)
    longer = ((h[:-2] * odd + h[1:-1]) * odd + h[2:]) * odd
    return np.concatenate([h, longer]), np.concatenate([at, at[1:-1]])


def surroundings(parts: list[bytes], at: np.ndarray, words: int, reach: int) -> np.ndarray:
    """Short hashes of the ``reach`` words before and after each seed: 16 bits each, zero where the text has fewer."""
    if reach < 1:
        return np.full(at.size, 1 << 16 | 1, np.uint32)
    runs, = run_hashes(parts, reach)
    short = np.concatenate([(runs >> np.uint64(40)).astype(np.uint32) % np.uint32(65535) + np.uint32(1), [np.uint32(0)]])
    before = np.where(at >= reach, at - reach, runs.size)
    return short[before] << np.uint32(16) | short[np.minimum(at + words, runs.size)]


def chains(at: list[int], source_at: list[int], weight: float) -> list[list[int]]:
    """Indexes of the seeds of each chain, best chains first; every seed is in one chain at most."""
    if len(at) == 1:
        return [[0]]
    ranks = {place: k for k, place in enumerate(sorted(set(source_at)), 1)}
    size = len(ranks)
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)  # best score so far by place in the source
    score, before = [weight] * len(at), [-1] * len(at)
    for j in sorted(range(len(at)), key=lambda j: (at[j], -source_at[j])):
        offset = GAP_COST * (at[j] + source_at[j])
        rank = ranks[source_at[j]]
        best, k = (-np.inf, -1), rank - 1
        while k > 0:
            best, k = max(best, tree[k]), k - (k & -k)
        if best[0] - offset > 0:
            score[j], before[j] = weight + best[0] - offset, best[1]
        entry, k = (score[j] + offset, j), rank
        while k <= size:
            if tree[k] < entry:
                tree[k] = entry
            k += k & -k
    used, found = [False] * len(at), []
    for j in sorted(range(len(at)), key=lambda j: -score[j]):
        chain = []
        while j >= 0 and not used[j]:
            used[j] = True
            chain.append(j)
            j = before[j]
        if chain:
            found.append(chain[::-1])
    return found


def common_words(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence."""
    first = 0
    while first < min(len(a), len(b)) and a[first] == b[first]:
        first += 1
    a, b = a[first:], b[first:]
    if not a or not b:
        return first
    places: dict[bytes, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    # One bit for each word of a; those that turn zero are where the subsequence grows.
    full = row = (1 << len(a)) - 1
    for word in b:
        both = row & places.get(word, 0)
        row = (row + both | row - both) & full
    return first + len(a) - row.bit_count()


def align(a: list[bytes], b: list[bytes], anchors: list[tuple[int, int]], words: int) -> tuple[int, int, int, int, float]:
    """Ends of the passage in both word lists and its similarity, from seeds that match in both."""
    (i, j), (p, q) = anchors[0], anchors[-1]
    while i and j and a[i - 1] == b[j - 1]:
        i, j = i - 1, j - 1
    end, source_end = p + words, q + words
    while end < len(a) and source_end < len(b) and a[end] == b[source_end]:
        end, source_end = end + 1, source_end + 1
    if len(anchors) == 1 or a[i:end] == b[j:source_end]:
        return i, end, j, source_end, 1.0
    same, at, source_at = 0, i, j
    for x, y in [*anchors, (end, source_end)]:
        if x >= at and y >= source_at:  # seeds that overlap the one before are covered by the next gap
            same += common_words(a[at:x], b[source_at:y])
            at, source_at = x, y
    return i, end, j, source_end, same / max(end - i, source_end - j)


def similar_parts(
    a: list[bytes], b: list[bytes], anchors: list[tuple[int, int]], words: int, min_words: int, similarity: float
) -> Iterator[tuple[int, int, int, int, float]]:
    """The aligned passage, or its similar parts if it has to be cut at its widest gaps to be similar enough."""
    waiting = [anchors]
    while waiting:
        chain = waiting.pop()
        i, end, j, source_end, same = align(a, b, chain, words)
        if min(end - i, source_end - j) < min_words:
            continue
        if same >= similarity:
            yield i, end, j, source_end, same
        elif len(chain) > 1:
            gaps = [max(x - p, y - q) for (p, q), (x, y) in zip(chain, chain[1:])]
            cut = gaps.index(max(gaps)) + 1
            waiting += [chain[:cut], chain[cut:]]


_SEEDS = pa.schema([("h", pa.int64()), ("t", pa.int64()), ("at", pa.int32())])
_PLACED = _SEEDS.append(pa.field("around", pa.int32()))
_RUNS = _SEEDS.append(pa.field("last", pa.int32()))
_FRAMED = _RUNS.append(pa.field("inner", pa.int64())).append(pa.field("around", pa.int64()))
_VERSION = ["h", "t", "at", "last", "inner"]
_SIDES = pa.schema([
    ("t", pa.int64()), ("at", pa.int32()), ("last", pa.int32()), ("side", pa.int64()), ("size", pa.int32()), ("least", pa.int32()),
])
_PAIR = pa.list_(pa.struct([("at", pa.int32()), ("source_at", pa.int32())]))
_CHAINS = pa.schema([
    ("t", pa.int64()), ("source", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
    ("source_start", pa.int32()), ("source_end", pa.int32()), ("anchors", _PAIR),
])
_CUT = pa.schema([("t", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("words", pa.binary())])
_PASSAGES = pa.schema([
    ("t", pa.int64()), ("source", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
    ("source_start", pa.int32()), ("source_end", pa.int32()), ("similarity", pa.float64()),
])


def _kept(df: DataFrame) -> DataFrame:
    """``df`` saved, once the shuffle files of the steps before it are gone."""
    free_shuffles(df.sparkSession)
    return saved(df)


def _held(marked: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Which hashes fall in a marked slot."""
    slots = h & np.uint64((1 << FILTER_BITS) - 1)
    return (marked[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _marked(shared: DataFrame) -> np.ndarray:
    """A bit for every slot that a hash ``h`` falls in: a filter of fixed size, whatever the number of hashes."""
    slot = F.col("h").bitwiseAND((1 << FILTER_BITS) - 1) + 1
    rows = shared.groupBy(F.bitmap_bucket_number(slot).alias("k")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    ).toLocalIterator()
    marked = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for k, bits in rows:
        marked[(k - 1) * len(bits):k * len(bits)] = np.frombuffer(bits, np.uint8)
    return marked


def _hashed(texts: DataFrame, find: Callable[[bytes], tuple[np.ndarray, ...]], schema: pa.Schema) -> DataFrame:
    """Rows of ``schema``: the hash, the text and the places that ``find`` gives for each hash of a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, held = batch.column(0).to_numpy(), batch.column(1)
            for k in range(0, len(held), 200):
                found = [find(text) for text in held[k:k + 200].to_pylist()]
                h, *places = (np.concatenate(x) for x in zip(*found))
                t = np.repeat(ids[k:k + 200], [f[0].size for f in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h.view(np.int64)), pa.array(t), *(pa.array(x.astype(f.type.to_pandas_dtype())) for x, f in zip(places, list(schema)[2:]))],
                    schema=schema,
                )

    return texts.select("t", F.col("text").cast("binary")).mapInArrow(run, from_arrow_schema(schema))


def _seeded(texts: DataFrame, words: int, window: int) -> DataFrame:
    """Seeds ``(h, t, at)`` of all texts."""
    return _hashed(texts, lambda text: with_longer(*seeds(text, words, window)), _SEEDS)


def _placed(texts: DataFrame, marked: Broadcast, words: int, window: int, reach: int) -> DataFrame:
    """The seeds that the filter may hold, with what is ``around`` them."""
    def find(text: bytes) -> tuple[np.ndarray, ...]:
        h, at = with_longer(*seeds(text, words, window))
        kept = _held(marked.value, h)
        h, at = h[kept], at[kept]
        return h, at, surroundings(text.lower().split(), at, words, reach) if h.size else at

    return _hashed(texts, find, _PLACED)


def _verbatim(texts: DataFrame, marked: Broadcast, words: int, window: int, min_words: int) -> DataFrame:
    """Verbatim passages of every text and the lowest text that holds the same run of ``min_words`` words."""
    runs = _kept(_hashed(texts, lambda text: long_runs(text, marked.value, words, window, min_words), _RUNS))
    first = runs.groupBy("h").agg(F.min(F.struct("t", "at", "last")).alias("first"), F.max("t").alias("high")).where("first.t < high")
    linked = runs.join(first, "h").where("t <> first.t").select(
        "t", F.col("first.t").alias("source"), "at", "last", F.col("first.at").alias("source_at"),
        F.col("first.last").alias("source_last"), (F.col("at") - F.col("first.at")).alias("moved"),
    )
    # Runs that start one word after another in both texts make up one passage.
    in_row = F.dense_rank().over(Window.partitionBy("t", "source", "moved").orderBy("at"))
    return linked.withColumn("part", F.col("at") - in_row).groupBy("t", "source", "moved", "part").agg(
        F.min("at").alias("start"), (F.max("last") + min_words).alias("end"),
        F.min("source_at").alias("source_start"), (F.max("source_last") + min_words).alias("source_end"),
    ).select("t", "source", "start", "end", "source_start", "source_end", F.lit(1.0).alias("similarity"))


def _versions(texts: DataFrame, marked: Broadcast, words: int, window: int, min_words: int) -> DataFrame:
    """Stretches between the same two seeds ``h`` that texts hold in different versions, and the ``first`` of each ``h``.

    Of texts that are equal as far as a passage around the stretch may reach, the lowest stands for all.
    """
    found = _hashed(texts, lambda text: framed(text, marked.value, words, window, min_words), _FRAMED)
    kinds = found.repartition("h").groupBy("h", "inner", "around").agg(F.min(F.struct("t", "at", "last")).alias("held"))
    same = Window.partitionBy("h")
    kinds = kinds.select(
        "h", "inner", "held.*", F.min(F.struct("held.t", "held.at", "held.last", "inner")).over(same).alias("first"),
        (F.min("inner").over(same) < F.max("inner").over(same)).alias("varied"),
    )
    return kinds.where("varied").drop("varied")


def _both_seeds(pairs: DataFrame) -> DataFrame:
    """Anchors from pairs of stretches: their first seeds and their last."""
    ends = F.array(F.struct("at", "source_at"), F.struct(F.col("last").alias("at"), F.col("source_last").alias("source_at")))
    return pairs.select("t", "source", F.explode(ends).alias("x")).select("t", "source", "x.*", F.lit(False).alias("alike"))


def _all_seeds(pairs: DataFrame, texts: DataFrame, owners: DataFrame, words: int, window: int) -> DataFrame:
    """Anchors from pairs of stretches, and from all other seeds that the same two texts share."""
    both = _kept(pairs.select("t", "source").distinct())
    named = both.select("t").union(both.select("source")).distinct()
    held = _kept(_seeded(_held_places(texts, _kept(named.join(owners, "t"))), words, window))
    there = held.groupBy("h", F.col("t").alias("source")).agg(F.min("at").alias("source_at"))
    shared = both.join(held, "t").join(there, ["source", "h"]).select("t", "source", "at", "source_at", F.lit(False).alias("alike"))
    return shared.unionByName(_both_seeds(pairs))


def _alone(versions: DataFrame, parts: DataFrame, words: int, min_words: int) -> DataFrame:
    """The versions of a stretch that share no whole passage around it with the ``source`` they are held against."""
    long = F.least(F.col("end") - F.col("start"), F.col("source_end") - F.col("source_start")) >= min_words
    linked = parts.where(long).select(F.col("t").alias("of"), F.col("source").alias("by"), "start", "end")
    return versions.join(linked, F.expr(f"t = of AND source = by AND at >= start AND last + {words} <= end"), "left_anti")


def _to_others(versions: DataFrame, alone: DataFrame) -> DataFrame:
    """Pairs of each version that is ``alone`` and a few of its stretch that are not.

    They are picked by hash, the same ones for all. Where every version is alone, one of them stands for the rest.
    """
    marked = versions.join(alone.select("h").distinct(), "h", "left_semi").join(alone.withColumn("alone", F.lit(True)), _VERSION, "left")
    rank = [F.struct(F.col("alone").isNotNull(), F.xxhash64("t", F.lit(k))) for k in range(OTHERS)]
    picked = marked.groupBy("h").agg(
        F.min(F.col("alone").isNotNull()).alias("none"),
        F.array(*(F.min_by(F.struct("t", "at", "last"), r) for r in rank)).alias("picked"),
    ).select("h", F.explode(F.when(F.col("none"), F.slice("picked", 1, 1)).otherwise(F.array_distinct("picked"))).alias("other"))
    return alone.join(picked, "h").where("t <> other.t").select(
        *_VERSION, F.col("other.t").alias("source"), F.col("other.at").alias("source_at"), F.col("other.last").alias("source_last"),
    )


def beside(text: bytes, at: np.ndarray, last: np.ndarray, words: int, window: int, min_words: int) -> tuple[np.ndarray, ...]:
    """Hashes of what lies right before and right after stretches of a text.

    If two versions are all that changed in a passage of ``min_words`` words, the words that the shorter one
    lacks are equal around them, and half of those at least are on one side. If there are changes further
    out as well, the texts share a third seed there. Gives for every hash the index of its stretch, the number
    of words in it (-1 for a seed), and the least number that its stretch asks for.
    """
    parts = text.lower().split()
    starts, ends, hashed = _hasher(parts)
    half = (np.maximum(0, min_words - (last + words - at)) + 1) // 2
    least = np.where(half > 0, 1 << np.log2(np.maximum(half, 1)).astype(np.int64), 0)
    index = np.flatnonzero(least == 0)
    found = [(np.zeros(index.size, np.uint64), index, np.zeros(index.size, np.int64))]
    size = 1
    while size <= min_words // 2:
        before = np.flatnonzero((least <= size) & (at >= size))
        after = np.flatnonzero((least <= size) & (last + words + size <= len(parts)))
        first = last[after] + words
        found.append((hashed(starts[at[before] - size], ends[at[before] - 1]), before, np.full(before.size, size)))
        found.append((~hashed(starts[first], ends[first + size - 1]), after, np.full(after.size, size)))
        size *= 2
    h, seed_at = _picked(hashed(starts[: len(parts) - words + 1], ends[words - 1:]), window)
    reach = min_words - words
    for turn, low, high in ((np.uint64(0), at - reach, np.minimum(at, last - reach)), (~np.uint64(0), np.maximum(last, at + reach) + 1, last + reach + 1)):
        low, high = np.searchsorted(seed_at, low), np.searchsorted(seed_at, high)
        count = np.maximum(0, high - low)
        seed = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        found.append((h[seed] ^ turn, np.repeat(np.arange(at.size), count), np.full(seed.size, -1)))
    side, index, sizes = map(np.concatenate, zip(*found))
    return side, index, sizes, least[index]


def _beside(texts: DataFrame, words: int, window: int, min_words: int) -> DataFrame:
    """What is ``beside`` each of the ``places`` (at, last) of a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                at, last = (np.array([p[k] for p in places], np.int64) for k in ("at", "last"))
                side, index, size, least = beside(text, at, last, words, window, min_words)
                columns = [np.full(side.size, t), at[index], last[index], side.view(np.int64), size, least]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(f.type.to_pandas_dtype())) for c, f in zip(columns, _SIDES)], schema=_SIDES)

    return texts.select("t", F.col("text").cast("binary"), "places").mapInArrow(run, from_arrow_schema(_SIDES))


def _apart(versions: DataFrame, alone: DataFrame, texts: DataFrame, owners: DataFrame, words: int, window: int, min_words: int) -> DataFrame:
    """Pairs of versions of a stretch, one of them ``alone``, that have enough words beside it in common for a passage."""
    others = versions.join(alone.select("h").distinct(), "h", "left_semi").join(alone.withColumn("alone", F.lit(True)), _VERSION, "left")
    wanted = others.groupBy("t").agg(F.collect_set(F.struct("at", "last")).alias("places"))
    sides = _beside(_held_places(texts, _kept(wanted.join(owners, "t"))), words, window, min_words)
    others = _kept(others.join(sides, ["t", "at", "last"]))
    named = others.select("h", "side", "size", *(F.col(c).alias(f"source_{c}") for c in ("at", "last", "inner", "least", "alone")), F.col("t").alias("source"))
    pairs = others.where("alone").join(named, ["h", "side", "size"]).where(
        "(size < 0 OR size = greatest(least, source_least)) AND inner <> source_inner AND t <> source AND (source_alone IS NULL OR t > source)"
    )
    return pairs.select("t", "source", "at", "last", "source_at", "source_last").distinct()


def _held_places(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row of each text that has ``wanted`` places, with them."""
    count = wanted.count()
    if count <= SENT_TEXTS:
        held = texts.join(F.broadcast(wanted), "t")
    elif count <= SENT_HASHES:
        held = texts.join(F.broadcast(wanted.select("t")), "t", "left_semi").join(wanted, "t")
    else:
        held = texts.join(wanted, "t")
    return held.where("id = owner")


def _compared(
    texts: DataFrame, owners: DataFrame, anchors: DataFrame, words: int, window: int, min_words: int, similarity: float
) -> DataFrame:
    """The passages of at least ``min_words`` words around the ``anchors`` of each pair of texts."""
    chained = _kept(_chained(anchors, words, window, min_words))
    wanted = chained.select("t", "start", "end").union(chained.select("source", "source_start", "source_end"))
    wanted = wanted.groupBy("t").agg(F.collect_set(F.struct("start", "end")).alias("places"))  # no more than a text has seeds
    wanted = _kept(wanted.join(owners, "t"))
    pieces = _cut(_held_places(texts, wanted)).dropDuplicates(["t", "start", "end"])
    both = chained.join(pieces, ["t", "start", "end"]).join(
        pieces.toDF("source", "source_start", "source_end", "source_words"), ["source", "source_start", "source_end"]
    )
    return _kept(_aligned(both.select("t", "source", "start", "source_start", "anchors", "words", "source_words"), words, min_words, similarity))


def _not_within(pieces: DataFrame, others: DataFrame) -> DataFrame:
    """The pieces that do not lie within one of the others between the same two texts."""
    names = ["t", "source", "start", "end", "source_start", "source_end"]
    turned = others.select("source", "t", "source_start", "source_end", "start", "end")
    a, b = pieces.alias("a"), others.select(names).union(turned).toDF(*names).alias("b")
    within = (F.col("a.t") == F.col("b.t")) & (F.col("a.source") == F.col("b.source"))
    for start, end in (("start", "end"), ("source_start", "source_end")):
        within &= (F.col(f"a.{start}") >= F.col(f"b.{start}")) & (F.col(f"a.{end}") <= F.col(f"b.{end}"))
    return a.join(b, within, "left_anti")


def _chained(anchors: DataFrame, words: int, window: int, min_words: int) -> DataFrame:
    """Chains of every pair of texts that may reach ``min_words``, with the room their ends may grow into.

    A seed by itself grows into a passage only if the words right before it or right
    after it are alike too (``alike``). Most seeds that texts share by chance end here.
    """
    room = window + words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held, anchor_at, anchor_source_at = [], [0], [], []
            pairs = batch.column(2)
            all_at, all_source_at, all_alike = (c.to_pylist() for c in pairs.flatten().flatten())
            ends = np.cumsum(pairs.value_lengths().to_numpy()).tolist()
            for t, source, first, last in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), [0, *ends], ends):
                alike = dict(zip(zip(all_at[first:last], all_source_at[first:last]), all_alike[first:last]))
                at, source_at = map(list, zip(*alike))
                for chain in chains(at, source_at, float(words)):
                    (x, y), (p, q) = ((at[k], source_at[k]) for k in (chain[0], chain[-1]))
                    if max(p - x, q - y) + words + 2 * room < min_words or len(chain) == 1 and not alike[at[chain[0]], source_at[chain[0]]]:
                        continue
                    start, source_start = max(0, x - room), max(0, y - room)
                    rows.append((t, source, start, p + words + room, source_start, q + words + room))
                    anchor_at += [at[k] - start for k in chain]
                    anchor_source_at += [source_at[k] - source_start for k in chain]
                    held.append(len(anchor_at))
            anchors = pa.StructArray.from_arrays(
                [pa.array(anchor_at, pa.int32()), pa.array(anchor_source_at, pa.int32())], fields=list(_PAIR.value_type)
            )
            made = zip(*rows) if rows else [()] * (len(_CHAINS) - 1)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(made, _CHAINS.types)), pa.ListArray.from_arrays(pa.array(held, pa.int32()), anchors)],
                schema=_CHAINS,
            )

    grouped = anchors.groupBy("t", "source").agg(F.sort_array(F.collect_set(F.struct("at", "source_at", "alike"))).alias("pairs"))
    return grouped.mapInArrow(run, from_arrow_schema(_CHAINS))


def _cut(texts: DataFrame) -> DataFrame:
    """The words of each of ``places`` (start, end) of a text, lower-cased and joined by spaces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                rows = []
                for t, text, places in zip(*(c.to_pylist() for c in batch.slice(k, 200).columns)):
                    words = text.lower().split()
                    rows += [{"t": t, **p, "words": b" ".join(words[p["start"]:p["end"]])} for p in places]
                yield pa.RecordBatch.from_pylist(rows, schema=_CUT)

    return texts.select("t", F.col("text").cast("binary"), "places").mapInArrow(run, from_arrow_schema(_CUT))


def _aligned(chained: DataFrame, words: int, min_words: int, similarity: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            pairs = batch.column(4)
            places = list(zip(*(c.to_pylist() for c in pairs.flatten().flatten())))
            ends = np.cumsum(pairs.value_lengths().to_numpy()).tolist()
            plain = [batch.column(k).to_pylist() for k in (0, 1, 2, 3, 5, 6)]
            for t, source, start, source_start, a, b, first, last in zip(*plain, [0, *ends], ends):
                found = similar_parts(a.split(), b.split(), places[first:last], words, min_words, similarity)
                rows += [
                    (t, source, start + i, start + end, source_start + j, source_start + source_end, same)
                    for i, end, j, source_end, same in found
                ]
            made = zip(*rows) if rows else [()] * len(_PASSAGES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(made, _PASSAGES.types)], schema=_PASSAGES)

    return chained.mapInArrow(run, from_arrow_schema(_PASSAGES))


def _word_counts(texts: DataFrame) -> DataFrame:
    """``(id, t, n)``: the number of words of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = pa.array([len(text.as_py().split()) for text in batch.column(2)], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), n], names=["id", "t", "n"])

    named = texts.select("id", "t")
    return texts.select("id", "t", F.col("text").cast("binary")).mapInArrow(run, named.schema.add("n", IntegerType()))


def _whole(pieces: DataFrame, words: int) -> DataFrame:
    """For every piece of a text that starts at ``start``, the whole passage it lies in.

    Pieces that overlap by at least ``words`` words belong to one passage, even
    if each of them was found in another document.
    """
    ends = pieces.groupBy("t", "start").agg(F.max("end").alias("end"))  # one row for each word of a text at most
    ahead = Window.partitionBy("t").orderBy("start")
    reached = F.max("end").over(ahead.rowsBetween(Window.unboundedPreceding, -1))
    parts = ends.withColumn("first", F.coalesce(F.col("start") > reached - words, F.lit(True)).cast("int"))
    parts = parts.withColumn("part", F.sum("first").over(ahead))
    whole = Window.partitionBy("t", "part")
    return parts.select("t", "start", F.min("start").over(whole).alias("from"), F.max("end").over(whole).alias("to"))


def shared_passages(
    docs: DataFrame, min_words: int = 50, similarity: float = 0.8, words: int = 5, window: int = 16,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Passages of at least ``min_words`` words that two documents share.

    One row for each passage: the id, the id of the other document
    (``source_id``), the word places in both (end exclusive) and the share of
    words in common. A passage that other documents hold only in overlapping parts
    has a row for each part; ``passage_start`` and ``passage_end`` give it whole. Where a
    text repeats a few words over and over, the whole stretch is one row, and may be longer
    in one text than in the other. Of texts that occur several times one copy (the smallest
    id) takes part; each other copy has one row that names it, with its whole
    text as the passage. Documents without such passages, null texts and rows
    without an id have no row; so have repeated rows of one document.
    Many versions of one passage need not be paired with each other: those that share it with the
    first version, or with one of a few others, have a row for that one.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        "id IS NOT NULL AND text IS NOT NULL"
    ).withColumn("t", F.xxhash64("text"))
    window = max(1, min(window, min_words - words + 1))  # a passage holds a whole window at least
    owners = _kept(texts.groupBy("t").agg(F.min("id").alias("owner")))
    found = _seeded(texts, words, window)
    shared = _kept(found.groupBy("h").agg(F.min("t").alias("low"), F.max("t").alias("high")).where("low < high"))
    marked = docs.sparkSession.sparkContext.broadcast(_marked(shared))
    least = min(min_words, window + words)
    # Of the other words of so long a verbatim passage, half at least are on one side of a seed.
    met = _kept(_placed(texts, marked, words, window, (least - words + 1) // 2).join(shared, "h").distinct())
    places = met.where("t = low OR t = high").groupBy("h", F.col("t").alias("source")).agg(F.min(F.struct("at", "around")).alias("there"))
    links = met.where("t <> low").select("h", "t", "at", "around", F.explode(F.array("low", "high")).alias("source")).where("t <> source")
    apart = F.col("around").bitwiseXOR(F.col("there.around"))
    sides = [(F.shiftrightunsigned(x, 16), x.bitwiseAND(65535)) for x in (F.col("around"), apart)]
    alike = reduce(Column.__or__, [(held != 0) & (differs == 0) for held, differs in zip(*sides)])
    anchors = links.join(places, ["h", "source"]).select("t", "source", "at", F.col("there.at").alias("source_at"), alike.alias("alike"))
    versions = _kept(_versions(texts, marked, words, window, min_words))
    to_first = versions.where("inner <> first.inner AND t <> first.t").select(
        "t", F.col("first.t").alias("source"), "at", "last", F.col("first.at").alias("source_at"), F.col("first.last").alias("source_last"),
    )
    near = _compared(texts, owners, anchors.unionByName(_both_seeds(to_first)), words, window, least, similarity)
    verbatim = _kept(_not_within(_verbatim(texts, marked, words, window, min_words), near))
    parts = _not_within(near, verbatim).unionByName(verbatim)
    others = versions.where("t <> first.t OR at <> first.at")
    alone = _kept(_alone(others.withColumn("source", F.col("first.t")), near.unionByName(verbatim), words, min_words).select(_VERSION))
    others = others.select(_VERSION)
    tried = _kept(_to_others(others, alone))
    some = _compared(texts, owners, _all_seeds(tried, texts, owners, words, window), words, window, min_words, similarity)
    met_others = tried.join(_alone(tried, some, words, min_words), tried.columns, "left_anti")
    alone = _kept(alone.join(met_others, _VERSION, "left_anti"))
    rest = _kept(_apart(others, alone, texts, owners, words, window, min_words))
    more = some.unionByName(_compared(texts, owners, _all_seeds(rest, texts, owners, words, window), words, window, min_words, similarity)).distinct()
    parts = _kept(parts.unionByName(_not_within(more, parts)))
    whole = _kept(_whole(
        parts.select("t", "start", "end").union(parts.select("source", "source_start", "source_end")), words
    ))
    passages = parts.join(whole, ["t", "start"]).join(
        whole.toDF("source", "source_start", "source_from", "source_to"), ["source", "source_start"]
    ).where(F.least(F.col("to") - F.col("from"), F.col("source_to") - F.col("source_from")) >= min_words)
    named = passages.join(owners, "t").join(owners.toDF("source", "source_owner"), "source").select(
        F.col("owner").alias(id_col), F.col("source_owner").alias("source_id"), "start", "end", "source_start", "source_end",
        "similarity", F.col("from").alias("passage_start"), F.col("to").alias("passage_end"),
    )
    sizes = _word_counts(texts).where(F.col("n") >= min_words)
    copies = sizes.join(owners, "t").where("id <> owner").select(
        F.col("id").alias(id_col), F.col("owner").alias("source_id"), F.lit(0).alias("start"), F.col("n").alias("end"),
        F.lit(0).alias("source_start"), F.col("n").alias("source_end"), F.lit(1.0).alias("similarity"),
        F.lit(0).alias("passage_start"), F.col("n").alias("passage_end"),
    )
    free_shuffles(docs.sparkSession)
    return named.unionByName(copies.distinct())


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All passages of 50 words or more that documents share."""
    return shared_passages(read_table(spark, source_dir, "documents", ["doc_id", "text"]))
