"""A text quality classifier made of a few weighted rules.

Small decision trees are grown on statistics of labelled texts. Every path from
a root is a candidate rule: a conjunction of limits such as "over 0.4 symbols a
word and at most 12 words a line". A logistic model with a lasso penalty then
keeps the rules that matter, and these become one Spark column expression.

Only statistics of a text enter its score. A null text counts as an empty one,
texts are read whole whatever their length, repeated rows are scored alike, and
other columns have no effect.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from math import log
from operator import add, and_, eq

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from parlor.functions.steps import fresh_folder, written

STATISTICS = ("words", "word_bytes", "distinct_words", "echoed_words", "symbols", "exclamations", "capitals", "digits",
              "stops", "line_words", "distinct_lines")
#: About how many labelled texts are learned from at most.
EXAMPLES = 20_000
TREES = 20
DEPTH = 3
PENALTY = 0.002
SEED = 1


def _share(part: int, whole: int) -> float:
    return part / whole if whole else 0.0


def _describe(text: bytes) -> tuple[float, ...]:
    """The values of `STATISTICS`; words end at white space."""
    def count(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    n, capitals = len(words), count(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return (float(n), _share(sum(map(len, words)), n), _share(len(set(words)), n),
            _share(sum(map(eq, words, islice(words, 1, None))), n), _share(count(b"#*$%&|<>"), n), _share(count(b"!"), n),
            _share(capitals, capitals + count(b"abcdefghijklmnopqrstuvwxyz")), _share(count(b"0123456789"), len(text)),
            _share(count(b".,;:?"), n), _share(n, len(lines)), _share(len(set(lines)), len(lines)))


def statistics(text: Column) -> Column:
    """A struct of the `STATISTICS` of a text: its size, shares of its words, letters or lines, and marks per word."""
    def of_texts(texts: pa.Array) -> pa.Array:
        rows = [_describe(value.as_py() or b"") for value in texts]
        return pa.array([dict(zip(STATISTICS, row)) for row in rows], pa.struct([(s, pa.float64()) for s in STATISTICS]))

    return F.arrow_udf(of_texts, ", ".join(f"{name} double" for name in STATISTICS))(text.cast("binary"))


@dataclass(frozen=True)
class Rule:
    """Holds where every named statistic is above its lower and at most at its upper limit."""

    limits: tuple[tuple[str, float, float], ...]

    def narrowed(self, name: str, low: float, high: float) -> Rule:
        limits = {n: (a, b) for n, a, b in self.limits}
        a, b = limits.get(name, (float("-inf"), float("inf")))
        limits[name] = max(a, low), min(b, high)
        return Rule(tuple((n, *ab) for n, ab in sorted(limits.items())))

    def holds(self) -> Column:
        tests = [test for name, low, high in self.limits
                 for test, limit in ((F.col(name) > low, low), (F.col(name) <= high, high)) if abs(limit) < float("inf")]
        return reduce(and_, tests)


def tree_paths(nodes: Iterable[Row]) -> list[Rule]:
    """The distinct rules that lead from the roots of trees to their other nodes.

    Nodes have (treeID, nodeData), as Spark saves tree models.
    """
    by_place = {(node.treeID, node.nodeData.id): node.nodeData for node in nodes}
    found, waiting = {}, [(place, Rule(())) for place in sorted(by_place) if place[1] == 0]
    while waiting:
        (tree, number), rule = waiting.pop()
        node = by_place[tree, number]
        if rule.limits:
            found[rule] = None
        if node.leftChild >= 0:
            name, cut = STATISTICS[node.split.featureIndex], node.split.leftCategoriesOrThreshold[0]
            waiting.append(((tree, node.leftChild), rule.narrowed(name, float("-inf"), cut)))
            waiting.append(((tree, node.rightChild), rule.narrowed(name, cut, float("inf"))))
    return list(found)


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with their weights; `score` is the probability of label 1 as a column over the statistics."""

    base: float
    weighted: tuple[tuple[Rule, float], ...] = ()

    def score(self) -> Column:
        total = reduce(add, [F.when(rule.holds(), weight).otherwise(0.0) for rule, weight in self.weighted], F.lit(self.base))
        return 1 / (1 + F.exp(-total))


def learn(examples: DataFrame) -> RuleEnsemble:
    """The ensemble for `examples`: a bounded table of `STATISTICS` and a `label` of 0 or 1.

    Without examples of both labels no rule can be learned, and every score is near the share of label 1.
    """
    spark = examples.sparkSession
    good, every = examples.agg(F.sum("label"), F.count("*")).first()
    constant = RuleEnsemble(log(((good or 0) + 1) / (every - (good or 0) + 1)))
    if not good or good == every:
        return constant
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=SEED)
    folder = fresh_folder(spark, "trees")
    forest.fit(examples.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))).write().save(folder)
    rules = tree_paths(spark.read.parquet(f"{folder}/data").collect())
    if not rules:
        return constant
    held = examples.select("label", array_to_vector(F.array(*[r.holds().cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False).fit(held)
    weights = [float(w) for w in lasso.coefficients]
    return RuleEnsemble(float(lasso.intercept), tuple((r, w) for r, w in zip(rules, weights) if w))


def held_out(doc_id: Column) -> Column:
    """True for the third of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of `docs` (doc_id, text).

    The model is learned from at most about `examples` rows of `labels` (doc_id,
    quality), picked by a hash of their id, and never from held-out documents.
    Labels that are null or belong to no document have no effect.
    """
    described = written(docs.select("doc_id", statistics(F.col("text")).alias("s")).select("doc_id", "s.*"), "statistics")
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    share = int(min(1.0, examples / max(known.count(), 1)) * (1 << 20))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share)
    chosen = chosen.select("doc_id", F.col("quality").cast("double").alias("label"))
    # The sample is small, so one file holds it, in an order that reruns repeat.
    table = described.join(chosen, "doc_id").repartition(1).sortWithinPartitions("doc_id", *STATISTICS)
    model = learn(written(table.select("label", *STATISTICS), "examples"))
    return described.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
