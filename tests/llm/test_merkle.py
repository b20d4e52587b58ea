"""Fingerprints of texts and of their edited forms."""

import random
from hashlib import sha256

from parlor.llm import merkle

SCHEMA = "doc_id long, text string, rank string, part string, key string"


def made_rows():
    rng = random.Random(4)
    prose = lambda: "".join(rng.choice(["Wort ", "é ", "end. ", "🙂", "\n", "x", " y"]) for _ in range(rng.randrange(400)))
    texts = [prose() for _ in range(80)] + [None, "", "a", "no marks " * 20000, "\n\n", "ab"]
    return [(i * 13 % 1009, text, "", None, "") for i, text in enumerate(texts)]


def test_every_text_meets_the_next(spark):
    rows = made_rows()
    found = {r.doc_id: r for r in merkle.compare_with_next(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    ordered = sorted(((i, text or "") for i, text, *_ in rows), reverse=True)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        n = len(text) // 3
        edited = text[:len(text) - n] + after[:n]
        r = found[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        own, other, following = (merkle.written_tree(merkle.tree(t)) for t in (text, edited, after))
        assert (r.fingerprint, r.edited_fingerprint) == (own, other)
        assert (r.near_edited, r.near_next) == (merkle.likeness(own, other), merkle.likeness(own, following))
        assert (own == other) == (text == edited)


def test_repeated_and_null_ids(spark):
    rows = [(5, "a. b", "", "", ""), (5, "a. b", "", "", ""), (5, "c", "", "", ""), (None, "d", "", "", ""), (None, None, "", "", "")]
    found = merkle.compare_with_next(spark.createDataFrame(rows * 9, SCHEMA)).collect()
    assert sorted(str(r.doc_id) for r in found) == ["5"] * 27 + ["None"] * 18
    single = merkle.compare_with_next(spark.createDataFrame(rows[:1], SCHEMA)).collect()
    assert [(r.doc_id, r.near_next) for r in single] == [(5, 1.0)]
    assert merkle.compare_with_next(spark.createDataFrame([], SCHEMA)).count() == 0


def test_changes_are_located():
    lines = [f"Line {i} says this. And then that." for i in range(40)]
    old = "\n".join(lines)
    new = "\n".join([*lines[:20], "Put in.", *lines[20:30], lines[30].replace("that", "THAT"), *lines[31:]])
    assert [new[a:b] for a, b in merkle.changed_spans(old, new)] == ["Put in.", " And then THAT."]
    assert merkle.changed_spans(old, old) == [] and merkle.changed_spans("", "x") == [(0, 1)]
    assert merkle.likeness(*(merkle.written_tree(merkle.tree(t)) for t in (old, new))) > 0.9
