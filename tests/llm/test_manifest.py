"""The dataset manifest against a tree built in plain Python."""

import hashlib
import zlib

from regscope.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, pos long, tree string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, lower=False):
    text = row[4]
    if lower and text is not None:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def climb(nodes, keep):
    """(root, siblings of the node at ``keep``, lefts and rights) of one tree."""
    beside = []
    while len(nodes) > 1:
        start = keep // 16 * 16
        beside.append(("".join(nodes[start:keep]), "".join(nodes[keep + 1:start + 16])))
        nodes, keep = [sha("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)], keep // 16
    return nodes[0], beside


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append(row)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    for group in trees.values():
        group.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    subroots = [climb([leaf(r) for r in trees[s]], 0)[0] for s in order]
    out = []
    for k, source in enumerate(order):
        root, upper = climb(subroots, k)
        nodes = [leaf(r) for r in trees[source]]
        for place, row in enumerate(trees[source]):
            path = climb(nodes, place)[1] + upper
            found = leaf(row, row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0)
            for left, right in path:
                found = sha(left + found + right)
            out.append((row[0], nodes[place], subroots[k], root, sha("".join(a + b for a, b in path)), found, found == root))
    return out


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)
    now = [manifest.lowered(c) if c == "text" else docs[c] for c in manifest.LEAF_COLUMNS]
    found = manifest.manifest(docs, now)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected(rows)))


def test_manifest_matches_a_tree_built_by_hand(spark):
    rows = [(k, "big", "en", k, f"Text {k}") for k in range(4400)]  # several blocks, the last with one row
    rows += [(k, f"s{k % 19}", None, None, "é" * (k % 7) + "Ä B") for k in range(5000, 5057)]
    rows += [(6000, None, None, None, None), (6001, "", "en", 0, ""), (6002, "one", "en", 9, "A" * 200_000)]
    rows += [(None, "big", None, None, "No Key"), (7, "big", "en", 7, "Text 7"), (7, "big", "en", 7, "Other")]
    check(spark, rows)


def test_blocks_end_where_levels_do(spark):
    for size in (1, 17, 257):
        check(spark, [(k, "only", "en", 1, "Same Text") for k in range(size)])


def test_an_empty_table_has_an_empty_manifest(spark):
    check(spark, [])
