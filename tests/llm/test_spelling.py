"""Spelling variants against a search that compares every word with every other."""

import random
import re
from collections import Counter

import numpy as np

from parlor.llm import spelling

SCHEMA = "doc_id long, text string, word string, n string"


def plain_words(rows):
    found = Counter()
    for _, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            found["".join(c.lower() if c < "\x7f" else c for c in run)] += 1
    return {w: n for w, n in found.items() if len(w) >= 6 and n >= 5}


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_groups(rows):
    words, found = plain_words(rows), {}
    for word, n in words.items():
        others = sorted((-m, other) for other, m in words.items() if near(word, other))
        best = others[0] if others and -others[0][0] >= 5 * n else None
        found[word] = (n, len(others), best and best[1], best and -best[0])
    for word in found:
        root = word
        while found[root][2]:
            root = found[root][2]
        found[word] += (root,)
    return found


def made_rows():
    rng = random.Random(5)
    parts = ["an", "ti", "on", "er", "É", "é", "ß", "the", "a", "x"]
    words = ["".join(rng.choices(parts, k=rng.randrange(2, 6))) for _ in range(250)]
    words += [w[:k] + rng.choice("aeé") + w[k + rng.randrange(2):] for w in words for k in (1, 3)]
    weights = [rng.choice([1, 1, 2, 5, 30, 200]) for _ in words]
    texts = [rng.choice(" ,1\n").join(rng.choices(words, weights, k=rng.randrange(700))) for _ in range(60)]
    long_word = "ab" * 400
    odd = [None, "", "x" * 5, "TIONıtion " * 9, (long_word + " ") * 30, (long_word[:-1] + " ") * 5, "×" * 7 + " ",
           "Straße1Straßen " * 50, "anertin " * 6 + "Anertion," * 40 + "nertion " * 300, texts[0], texts[0]]
    return [*enumerate(texts + odd), (None, texts[1]), (3, texts[2])]


def test_equals_comparing_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "REGION_WORDS", 40)  # several regions, although the words are few
    rows = made_rows()
    docs = spark.createDataFrame([(k, t, "w", "n") for k, t in rows], SCHEMA)
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.group_variants(docs).collect()}
    expected = plain_groups(rows)
    assert found == expected
    assert any(e[2] and expected[e[2]][2] for e in expected.values())  # some chains have two steps


def test_trees_reach_every_point_in_range():
    points = np.random.default_rng(2).integers(0, 4, (500, 6)).astype(np.int16)
    for whole in (True, False):
        tree = spelling.grow(points, 20, whole)
        found = {(q, p) for leaf, at in spelling.reached(tree, points, 2) for q in at for p in leaf.points
                 if abs(points[q] - points[p]).sum() <= 2}
        assert found == set(zip(*map(list, np.nonzero(abs(points[:, None] - points).sum(2) <= 2))))


def test_no_rows(spark):
    assert spelling.group_variants(spark.createDataFrame([], SCHEMA)).count() == 0
