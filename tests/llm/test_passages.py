"""Passage removal against a brute-force version over all runs of 50 words."""

import random
import re

from parlor.llm import passages

SCHEMA = "doc_id long, text string, id string, key string, run string, at string"


def plain(rows):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, *_ in rows]
    first = {}
    for (i, *_), words in zip(rows, split):
        for s in range(len(words) - 49):
            run = tuple(words[s:s + 50])
            if i is not None:
                first[run] = min(first.get(run, i), i)
    out = []
    for (i, *_), words in zip(rows, split):
        cut = {s + k for s in range(len(words) - 49) if i is not None and first[tuple(words[s:s + 50])] < i
               for k in range(50)}
        out.append((i, len(words), len(cut), " ".join(w for k, w in enumerate(words) if k not in cut)))
    return sorted(out, key=repr)


def made_rows():
    rng = random.Random(8)
    source = [f"w{rng.randrange(500)}" for _ in range(4000)]
    rows = []
    for i in range(90):
        parts = [f"é{i}x{k}" for k in range(rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            at, n = rng.randrange(3900), rng.choice([20, 49, 50, 51, 63, 90])
            parts += source[at:at + n] + [f"own{i}{rng.random()}"] * rng.randrange(2)
        rows.append((i * 7 % 90, rng.choice([" ", "\n", " \t"]).join(parts), "x", None, "1", "2"))
    long_text = " ".join(f"v{k % 70000}" for k in range(150000))
    odd = [None, "", " ", "a", "b " * 49, "b " * 50, "b " * 51, "c " * 300, "c\n" * 300, rows[4][1], long_text, long_text + " end"]
    rows += [(1000 - k, text, None, "", "", "") for k, text in enumerate(odd)]
    return rows + [(None, rows[6][1], "", "", "", ""), rows[8], rows[8], (rows[9][0], rows[10][1], "", "", "", "")]


def test_matches_brute_force(spark):
    rows = made_rows()
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    for own, other in zip(sorted(map(tuple, found), key=repr), plain(rows), strict=True):
        assert own == other


def test_cover_holds_every_difference():
    assert {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER} == set(range(passages.PERIOD))


def test_no_rows(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
