"""The quality classifier on made-up texts whose labels it has not seen."""

import random

from parlor.llm import classifier

SCHEMA = "doc_id long, text string, score string, words string"


def made_text(rng, good):
    words = ["".join(rng.choices("aeioubcdlmnrst", k=rng.randrange(2, 9))) for _ in range(rng.randrange(60, 400))]
    kind = None if good else rng.randrange(3)
    if kind == 0:
        words = [w + rng.choice(["***", "&&&", "###"]) for w in words]
    elif kind == 1:
        words = [w.upper() + "!!" for w in words]
    elif kind == 2:
        words = [words[i // 20 * 20] for i in range(len(words))]
    return " ".join(w + ("\n" if rng.random() < 0.05 else "") for w in words)


def corpus(n=600):
    rng = random.Random(8)
    labels = [int(rng.random() < 0.7) for _ in range(n)]
    return [(i, made_text(rng, good), "s", "w") for i, good in enumerate(labels)], labels


def test_learns_from_others(spark):
    rows, labels = corpus()
    odd = [(None, rows[0][1], None, None), (9001, None, None, None), (9002, "", None, None), (9003, "é " * 300000, None, None),
           (0, rows[0][1], None, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    # Labels of held-out documents are turned round: learning from them would show.
    table = spark.createDataFrame([(i, q) for i, q in enumerate(labels)], "doc_id long, quality int")
    table = table.selectExpr("doc_id", "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) quality", "'x' label", "1 words")
    table = table.unionByName(spark.createDataFrame([(None, 1, "", 1), (77777, 0, "", 1), (1, None, "", 1)], table.schema))
    found = classifier.score_quality(docs, table).collect()
    assert len(found) == len(rows) + len(odd)
    held = [r for r in found if r.held_out]
    assert 150 < len(held) < 250
    assert sum(r.predicted == labels[r.doc_id] for r in held if r.doc_id < 600) >= 0.97 * len([r for r in held if r.doc_id < 600])
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert len({r.score for r in found if r.doc_id in (0, None)}) == 1


def test_rules_follow_every_path(spark):
    leaf = dict(leftChild=-1, rightChild=-1, split=(-1, []))
    nodes = [dict(id=0, leftChild=1, rightChild=2, split=(0, [5.0])), dict(id=1, **leaf),
             dict(id=2, leftChild=3, rightChild=4, split=(0, [9.0])), dict(id=3, **leaf), dict(id=4, **leaf)]
    table = spark.createDataFrame([(0, (n["id"], n["leftChild"], n["rightChild"], n["split"])) for n in nodes],
                                  "treeID int, nodeData struct<id: int, leftChild: int, rightChild: int, "
                                  "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>")
    rules = classifier.tree_paths(table.collect())
    values = spark.createDataFrame([(5.0,), (7.0,), (9.5,)], "words double")
    held = {tuple(r[0] for r in values.select(rule.holds()).collect()) for rule in rules}
    assert held == {(True, False, False), (False, True, True), (False, True, False), (False, False, True)}


def test_without_both_labels(spark):
    docs = spark.createDataFrame(corpus(20)[0], SCHEMA)
    for labels, expected in (([], 0.5), ([(i, 1) for i in range(20)], 0.9)):
        table = spark.createDataFrame(labels, "doc_id long, quality int")
        scores = {r.score for r in classifier.score_quality(docs, table).collect()}
        assert len(scores) == 1 and scores.pop() >= expected
        assert classifier.score_quality(docs.where("false"), table).count() == 0
