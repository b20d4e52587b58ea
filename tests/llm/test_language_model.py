"""The trie's scores against a plain n-gram model, and its gain on held-out texts."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from parlor.functions.steps import fresh_folder
from parlor.llm import language_model

SCHEMA = "doc_id long, text string, key string, n string, word string"


def split(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


def plain(rows, order):
    held = {i: zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0 for i, *_ in rows}
    train = [split(text) for i, text, *_ in rows if not held[i]]
    words, follows = Counter(w for t in train for w in t), defaultdict(Counter)
    for text in train:
        padded = [None, *text]
        for at in range(1, len(padded)):
            for start in range(max(0, at - order + 1), at):
                follows[tuple(padded[start:at])][padded[at]] += 1
    sums = {context: seen.total() for context, seen in follows.items()}
    total, out = words.total(), []
    for i, text, *_ in rows:
        found, base, score = split(text), 0.0, 0.0
        padded = [None, *found]
        for at in range(1, len(padded)):
            p = (words[padded[at]] + 0.1) / (total + 0.1 * (len(words) + 1))
            base += math.log10(p)
            for start in range(at - 1, max(0, at - order + 1) - 1, -1):
                if seen := follows.get(tuple(padded[start:at])):
                    p = (seen[padded[at]] + len(seen) * p) / (sums[tuple(padded[start:at])] + len(seen))
            score += math.log10(p)
        out.append((i, held[i], len(found), sum(words[w] > 0 for w in found), total, base, score))
    return out


def made_rows():
    rng = random.Random(1)
    follows = {f"w{k}": [f"W{rng.randrange(80)}" for _ in range(3)] for k in range(80)}
    rows = []
    for i in range(300):
        word, text = f"w{rng.randrange(80)}", []
        for _ in range(rng.randrange(60)):
            text.append(word if rng.random() < .97 else f"é{rng.random()}")
            word = rng.choice(follows[word]).lower()
        rows.append((i, rng.choice([" ", "\n\t"]).join(text), "", None, "x"))
    odd = [None, "", " ", "A a É", "long " * 60000, rows[3][1]]
    return rows + [(1000 + k, text, None, "", "") for k, text in enumerate(odd)] + [(None, "null id", "", "", "")]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "PAIRS_PER_FILE", 9000)
    rows = made_rows()
    found = {r.doc_id: r for r in language_model.score_held_out(spark.createDataFrame(rows, SCHEMA), order).collect()}
    held = []
    for expected in plain(rows, order):
        r = found[expected[0]]
        assert tuple(r)[:5] == expected[:5]
        assert r.base_score == pytest.approx(expected[5])
        # Probabilities and weights are kept in steps of 1/2048 of a power of ten, each off by 1/4096 at most.
        assert abs(r.score - expected[6]) <= r.n_tokens * order / 4096 + 1e-6
        held += [r.score - r.base_score] * (r.held_out and r.n_tokens > 20)
    assert sum(held) / len(held) > 5


def test_no_rows(spark):
    assert language_model.score_held_out(spark.createDataFrame([], SCHEMA)).count() == 0
    lone = language_model.score_held_out(spark.createDataFrame([(None, "a b", "", "", "")], SCHEMA)).first()
    assert (lone.held_out, lone.n_known, lone.train_tokens, lone.score) == (True, 0, 0, 0.0)


def test_counts_are_read_by_tasks_alone(spark, monkeypatch):
    driver, read = os.getpid(), language_model.mapped_array

    def read_by_task(uri):
        assert os.getpid() != driver
        return read(uri)

    monkeypatch.setattr(language_model, "PAIRS_PER_FILE", 500)
    monkeypatch.setattr(language_model, "mapped_array", read_by_task)
    model = language_model.train(spark.createDataFrame([(r[1],) for r in made_rows()[:100]], "text string"))
    assert len(model.firsts) > 3


def test_rare_successor_of_a_very_frequent_word(spark):
    folder, often = fresh_folder(spark, "trie"), 10**9
    # Made-up counts: word 5 follows itself a billion times and is followed by word 9 once.
    counts = spark.createDataFrame([(0, 1), (5, often + 1), (9, 1)], "word long, n long").coalesce(1)
    words = language_model.Level(counts.sortWithinPartitions("word").mapInArrow(
        language_model._vocabulary(folder), language_model.LEVEL))
    pairs = np.array([[0, 1, 1, 2], [1, 1, 2, 0]], np.int32).tobytes(), np.array([1, often, 1, 1], np.int32).tobytes()
    parts = spark.createDataFrame([(0, *pairs)], "part int, windows binary, counts binary").mapInArrow(
        language_model._part_files(folder, 3, 2), language_model.PART)
    model = language_model.NgramModel(words, parts.collect(), 2).smooth(spark, folder)
    _, _, logs = model.log_probabilities(np.array([5, 9, 0]), np.array([3]))
    plain = 1.1 / (often + 3 + 0.4)
    assert logs[1] == pytest.approx(math.log10((1 + 2 * plain) / (often + 3)), abs=1 / 4096)
