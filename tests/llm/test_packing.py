"""Packing against the tokenizer library and against the fewest sequences possible."""

import random
import zlib
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from regscope.llm import packing


def fewest(lengths, capacity):
    """The smallest number of sequences, by trying every way to fill them."""
    @lru_cache(None)
    def best(left):
        if not left:
            return 0
        first, rest = left[0], left[1:]
        def fill(room, k, kept):
            if k == len(rest):
                return 1 + best(tuple(kept))
            options = [fill(room, k + 1, kept + [rest[k]])]
            if rest[k] <= room:
                options.append(fill(room - rest[k], k + 1, kept))
            return min(options)
        return fill(capacity - first, 0, [])
    return best(tuple(sorted(lengths, reverse=True)))


def at_least(counts, capacity):
    """A lower bound: long pieces need a sequence each, and short ones fit only into the room these leave."""
    def bound(short):
        alone = sum(often for n, often in counts.items() if n > capacity - short)
        half = {n: often for n, often in counts.items() if capacity - short >= n > capacity // 2}
        room = sum((capacity - n) * often for n, often in half.items())
        rest = sum(n * often for n, often in counts.items() if short <= n <= capacity // 2)
        return alone + sum(half.values()) + max(0, -(-(rest - room) // capacity))
    return max(map(bound, range(capacity // 2 + 1)))


def test_plan_uses_every_piece_and_few_sequences():
    rng = random.Random(5)
    excess = 0
    for _ in range(60):
        lengths = [rng.randint(1, 20) for _ in range(9)]
        plan = packing.packing_plan({n: lengths.count(n) for n in lengths}, 20)
        assert sorted(n for times, part in plan for n, often in part for _ in range(times * often)) == sorted(lengths)
        assert all(sum(n * often for n, often in part) <= 20 for _, part in plan)
        excess += sum(times for times, _ in plan) - fewest(lengths, 20)
    assert excess <= 1
    big = {n: rng.randint(1, 10**9) for n in range(1, 2049)}
    plan = packing.packing_plan(big, 2048)
    assert len(plan) <= 2 * 2048
    assert sum(times for times, _ in plan) <= 1.001 * at_least(big, 2048)


def test_fullest_combination():
    assert packing.fullest({7: 1, 5: 2, 3: 1}, 13) == [(5, 2), (3, 1)]
    rng = random.Random(1)
    for _ in range(200):
        counts = {rng.randint(1, 12): rng.randint(1, 4) for _ in range(4)}
        room = rng.randint(0, 40)
        sums = {0}
        for n, often in counts.items():
            sums = {s + k * n for s in sums for k in range(often + 1) if s + k * n <= room}
        found = packing.fullest(counts, room)
        assert sum(n * often for n, often in found) == max(sums) and all(often <= counts[n] for n, often in found)


def test_documents_are_packed_whole(spark):
    rng = random.Random(2)
    words = ["river", "Stone,", "it's", "don't", "x1y22", "Ünïcode", "éa", "漢字", "🎈", "İstanbul", "ΟΔΟΣ", "<|endoftext|>", "́x"]
    spaces = [" ", "\n", "\t ", "\r\n", "\x0b", "\x0c", " ", " ", "\x1c"]
    texts = ["".join(rng.choice(words) + rng.choice(spaces) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " \n ", "a" * 5000, "one two three " * 3000, *["same text"] * 40]
    rows = [(k, t, "x", 1, 2) for k, t in enumerate(texts)] + [(3, texts[3], "y", 3, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, pos long, length long")
    library = Tokenizer.from_str(packing.tokenizer_json())
    library.encode_special_tokens = True
    found = packing.packed(docs, packing.tokenizer_json(), 256, ids=True)
    pieces = found.collect()
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: (p.piece, p.sequence_id))[::2 if k == 3 else 1]
        assert [i for p in own for i in p.ids] == ids
        assert [(p.piece, p.start, p.length) for p in own] == [(j, 256 * j, min(256, len(ids) - 256 * j)) for j in range(len(own))]
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in own)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    total = sum(filled.values())
    assert max(filled.values()) <= 256 and len(filled) <= -(-total // 256) + 1
    whole = {r.sequence_id: len(r.ids) for r in packing.sequences(found).collect()}
    assert whole == filled
    assert packing.packed(docs.limit(0), packing.tokenizer_json()).count() == 0
