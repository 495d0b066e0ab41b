"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

from regscope.llm import spelling

LETTERS = "abcdeé÷"


def one_edit(word):
    for k in range(len(word) + 1):
        yield from (word[:k] + c + word[k:] for c in LETTERS)
        if k < len(word):
            yield word[:k] + word[k + 1:]
            yield from (word[:k] + c + word[k + 1:] for c in LETTERS)


def expected(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: {v for v in one_edit(w) if v in counts and v != w} for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def documents(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, word string, n long")


def test_variants_match_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(6, 9))) for _ in range(120)]
    words += [rng.choice(list(one_edit(rng.choice(words)))) for _ in range(250)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "ababab", "bababa"]
    rows = []
    for k, word in enumerate(words):
        rows.append((k, f"{word.upper() if k % 2 else word} "))
        rows.append((1000 + k, f"{word}-" * (5 ** rng.randint(0, 4) + rng.randint(4, 9))))
    rows += [(k, " ".join(rng.choices(words, k=40))) for k in range(2000, 2600)] + [(None, None), (1, ""), (2, "12 .. 漢字"), (2, "12")]
    rows.append((2999, "eeeeda " * 7 + "eeeedab " * 60 + "eeeedabc " * 400))  # a chain of forms
    rows.append((3000, "long" * 50_000 + " word"))
    found = spelling.spelling_variants(documents(spark, rows)).collect()
    assert len(found) == len({r.word for r in found})
    want = expected([(d, t) for d, t in rows])
    assert {tuple(r) for r in found} == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_every_near_pair_meets_in_a_list():
    rng = random.Random(8)
    common = {g: rng.randint(1, 9) for g in ("ab", "abc", "bc", "ca", "ca\n", "aa", "aaa", "aab")}
    for _ in range(3000):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(1, 10)))
        other = rng.choice(list(one_edit(word)))
        assert spelling.filed_under(word, common, 4) & spelling.filed_under(other, common, 4), (word, other)


def test_long_texts_are_read_in_steps():
    text = "ab cde,é  fghij" * 9
    for step in (1, 2, 5, 1000):
        assert spelling.runs_of_letters(text, 1, step) == Counter(re.findall("[a-zé]+", text))
        assert spelling.runs_of_letters(text, 3, step) == Counter(re.findall("[a-zé]{3,}", text))


def test_no_documents(spark):
    assert spelling.spelling_variants(documents(spark, [(1, "short")]).limit(0)).count() == 0
