"""A tamper-evident manifest of a document table: a Merkle tree with versions.

Every row is a leaf, the SHA-256 digest of its columns. The leaves of a source,
in the order of their keys, are joined 16 at a time until one digest stands for
the source, and the sources are joined likewise into one root. Whoever keeps the
root can later prove that a document is unchanged with the digests beside its
path alone.

The tree is never changed in place. A changed leaf makes a version of its own
that copies only the nodes on the way to the root and shares all others, so any
number of changes can be judged side by side.

Spark works on aligned blocks of 256 neighbouring nodes. Blocks, not sources, are
dealt out to tasks, so one source may hold most of the rows. What a block hands
upwards is one node; what it gets back from above is one row with the digests
beside its path, and the versions of its leaves go on from there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .common import numbered, read_table, saved

FANOUT, ROUNDS = 16, 2
BLOCK = FANOUT**ROUNDS
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PATH = "array<struct<left:string,right:string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(columns: Sequence[Column]) -> Column:
    """The digest of one row: each value with its length in bytes, ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined(nodes: Sequence[str]) -> list[str]:
    """The level above ``nodes``."""
    return [digest("".join(nodes[k:k + FANOUT])) for k in range(0, len(nodes), FANOUT)]


def rounds_left(total: int) -> int:
    """How many levels of a block a tree with ``total`` nodes on this level still needs."""
    rounds = 0
    while total > 1 and rounds < ROUNDS:
        total, rounds = -(-total // FANOUT), rounds + 1
    return rounds


def siblings(levels: Sequence[Sequence[str]], place: int) -> list[tuple[str, str]]:
    """What stands left and right of a node's path, level by level."""
    steps = []
    for nodes in levels:
        start = place - place % FANOUT
        steps.append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + FANOUT])))
        place //= FANOUT
    return steps


def version_root(leaf: str, path: Iterable[tuple[str, str]]) -> str:
    """The root of the version with this leaf: new copies of its ancestors beside shared nodes."""
    for left, right in path:
        leaf = digest(left + leaf + right)
    return leaf


def in_blocks(nodes: DataFrame, schema: str, work: Callable[[list[dict]], Iterable[dict]]) -> DataFrame:
    """``work`` applied to the rows of each block (columns tree, block and pos), sorted by place."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        for _, block in groupby(rows(batches), itemgetter("tree", "block")):
            out.extend(work(list(block)))
            if len(out) >= BLOCK:
                yield pa.RecordBatch.from_pylist(out, schema=arrow)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    dealt = nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "pos")
    return dealt.mapInArrow(run, schema)


def in_trees(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each leaf's place in its tree, the tree's size and the block of the place."""
    return numbered(leaves, "tree", order).withColumn("block", F.floor(F.col("pos") / BLOCK))


def grown(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees of ``leaves``, a block's height apart; the last has one node for each tree."""
    tree_type = leaves.schema["tree"].dataType.simpleString()

    def parent(block: list[dict]) -> list[dict]:
        first, nodes = block[0], [r["node"] for r in block]
        rounds = rounds_left(first["total"])
        for _ in range(rounds):
            nodes = joined(nodes)
        # One node is left: a tree of a single node has no rounds, and a block is as wide as its rounds join.
        return [{
            "tree": first["tree"], "pos": first["block"], "block": first["block"] // BLOCK,
            "total": -(-first["total"] // FANOUT**rounds), "node": nodes[0],
        }]

    levels = [leaves]
    while len(levels) == 1 or not levels[-1].where("total > 1").isEmpty():
        below = levels[-1].select("tree", "block", "pos", "total", "node")
        levels.append(saved(in_blocks(below, f"tree {tree_type}, pos long, block long, total long, node string", parent)))
    return levels


def with_paths(levels: list[DataFrame], above: DataFrame, schema: str, finish: Callable[[dict, dict, list], dict]) -> DataFrame:
    """Walks down ``levels`` with the siblings of every node's path and gives ``finish`` of each leaf.

    ``above`` holds the path of each tree's top (tree, path, subroot). ``finish``
    gets the leaf's row, the row from above and the leaf's whole path.
    """
    tree_type = levels[0].schema["tree"].dataType.simpleString()

    def descend(last: bool):
        def work(block: list[dict]) -> Iterator[dict]:
            head, rows = block[0], block[1:]
            tree, nodes = [], [r["node"] for r in rows]
            for _ in range(rounds_left(rows[0]["total"])):
                tree.append(nodes)
                nodes = joined(nodes)
            upper = [(s["left"], s["right"]) for s in head["path"]]
            for k, row in enumerate(rows):
                path = siblings(tree, k) + upper
                if last:
                    yield finish(row, head, path)
                else:
                    steps = [{"left": left, "right": right} for left, right in path]
                    yield {"tree": row["tree"], "block": row["pos"], "subroot": head["subroot"], "path": steps}
        return work

    heads = above.select("tree", F.lit(0).cast("long").alias("block"), "subroot", "path")
    for k in range(len(levels) - 2, -1, -1):
        rows = heads.withColumn("pos", F.lit(-1).cast("long")).unionByName(levels[k], allowMissingColumns=True)
        heads = in_blocks(rows, schema if k == 0 else f"tree {tree_type}, block long, subroot string, path {PATH}", descend(k == 0))
    return heads


def manifest(
    docs: DataFrame, changed: Sequence[Column] | None = None, columns: Sequence[str] = LEAF_COLUMNS,
    key: str = "doc_id", source: str = "source",
) -> DataFrame:
    """One row for each row of ``docs``: its leaf, its source's subroot, the root, and how it verifies.

    ``changed`` gives the values of ``columns`` as they are found later (default:
    as they are now). ``folded_root`` is the root of the version with that leaf, and
    ``verified`` tells whether it is still the root. ``proof_sha256`` is the digest of
    all siblings of the leaf's path, from its level up and from left to right.

    Leaves are sorted by ``key`` (null first), rows with equal keys by digest. A
    missing source is a source of its own and comes first. Nulls differ from empty
    texts; repeated rows are leaves of their own; an empty table gives no rows;
    further columns of ``docs`` play no part.
    """
    key_type = docs.schema[key].dataType.simpleString()
    leaves = in_trees(saved(docs.select(
        F.col(source).alias("tree"), F.col(key).alias("key"), leaf_digest([F.col(c) for c in columns]).alias("node"),
        leaf_digest(changed or [F.col(c) for c in columns]).alias("found"),
    )), ["key", "node"])
    levels = grown(leaves)
    tops = levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "node")
    source_levels = grown(in_trees(tops, ["source"]))
    top = source_levels[-1].first()
    root = top["node"] if top else None

    def of_source(row: dict, head: dict, path: list) -> dict:
        steps = [{"left": left, "right": right} for left, right in path]
        return {"tree": row["source"], "subroot": row["node"], "path": steps}

    def of_leaf(row: dict, head: dict, path: list) -> dict:
        folded = version_root(row["found"], path)
        return {
            key: row["key"], "leaf": row["node"], "subroot": head["subroot"], "root": root,
            "proof_sha256": digest("".join(left + right for left, right in path)),
            "folded_root": folded, "verified": folded == root,
        }

    above = source_levels[-1].select("tree", F.lit(None).cast("string").alias("subroot"), F.array().cast(PATH).alias("path"))
    source_type = docs.schema[source].dataType.simpleString()
    sources = saved(with_paths(source_levels, above, f"tree {source_type}, subroot string, path {PATH}", of_source))
    return with_paths(
        levels, sources, f"`{key}` {key_type}, leaf string, subroot string, root string, proof_sha256 string, "
        "folded_root string, verified boolean", of_leaf,
    )


def lowered(text: str, key: str = "doc_id") -> Column:
    """The text with A-Z lower-cased in one of five documents, chosen by a checksum of the key."""
    chosen = F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0
    return F.when(chosen, F.translate(text, UPPER, UPPER.lower())).otherwise(F.col(text))


def lower_cased_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finds the documents whose capitals were lost, which is played through for one in five."""
    docs = read_table(spark, source_dir, "documents", LEAF_COLUMNS)
    return manifest(docs, [lowered(c) if c == "text" else F.col(c) for c in LEAF_COLUMNS])
