"""Removal of boilerplate lines: lines that many sites share.

How far a line spreads is the number of distinct sites that hold it. One
HyperLogLog sketch per line gathers its sites and merges by aggregation, so a
line on a third of all pages costs no more than any other. A line whose
estimate lies near the threshold gets an exact count of its sites before it is
judged. Boilerplate stays in one document, the one with the smallest id, so no
line vanishes from the corpus.

Lines are what lies between newlines, compared without blanks at either end by
64-bit hashes; lines without a word are left alone. A null text has no lines
and stays null. A null site counts as one site of its own. Rows with equal id
and text are one document; a null id never is the smallest unless a line has no
other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.functions.steps import written
from parlor.llm.columns import BLANKS, bound, text_key

MIN_SITES = 5
SKETCH_BITS = 12


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def placed_lines(docs: DataFrame, doc_id: str, text: str, site: str) -> DataFrame:
    """(id, key, at, line, site) of every line with a word."""
    trimmed = F.transform(_lines(docs[text]), lambda line: F.btrim(line, F.lit(BLANKS)))
    hashed = F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))
    return (docs.select(docs[doc_id].alias("id"), text_key(docs[text]).alias("key"),
                        F.xxhash64(docs[site], docs[site].isNull()).alias("site"),
                        F.posexplode(hashed).alias("at", "line"))
            .where("line is not null"))


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """(line, keeper) of the lines found on at least `min_sites` sites."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"), F.min("id").alias("keeper"))
    # Four standard errors of the sketch on either side of the threshold.
    margin = max(1.0, 4 * 1.04 / math.sqrt(2 ** sketch_bits) * min_sites)
    spread = written(spread.where(F.col("sites") >= min_sites - margin), "line-spread")
    near = spread.where(F.col("sites") <= min_sites + margin)
    exact = (lines.join(near.select("line"), "line", "left_semi").groupBy("line")
             .agg(F.count_distinct("site").alias("exact")).where(F.col("exact") >= min_sites))
    return (spread.where(F.col("sites") > min_sites + margin).select("line", "keeper")
            .unionByName(near.join(exact, "line").select("line", "keeper")))


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, doc_id: str = "doc_id", text: str = "text",
                        site: str = "source", removed: str = "removed_lines") -> DataFrame:
    """`docs` with boilerplate lines cut from the texts and, in a column `removed`, how many went.

    The other lines keep their order and their blanks.
    """
    lines = placed_lines(docs, doc_id, text, site)
    cut = (lines.join(shared_lines(lines, min_sites), "line")
           .where(~F.col("id").eqNullSafe(F.col("keeper")))
           .groupBy("id", "key").agg(F.collect_set("at").alias("cut")))
    # The numbers of a text's lines bound the array, whatever the number of documents that share them.
    cut = cut.select(F.struct("id", "key").alias("document"), "cut")
    kept = bound(_lines(docs[text]), lambda all_lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), cut["cut"]),
        lambda i: F.get(all_lines, i)), "\n"))
    count = F.coalesce(F.size(cut["cut"]), F.lit(0))
    columns = {name: docs[name] for name in docs.columns}
    columns[text] = F.when(cut["cut"].isNull(), docs[text]).otherwise(kept)
    columns[removed] = F.when(cut["cut"].isNull(), 0).otherwise(count).cast("long")
    return (docs.join(cut, cut["document"].eqNullSafe(F.struct(docs[doc_id].alias("id"), text_key(docs[text]).alias("key"))), "left")
            .select(*[column.alias(name) for name, column in columns.items()]))


def keep_unshared(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """`docs` without boilerplate lines and without the documents that held nothing else."""
    left = remove_shared_lines(docs, min_sites, removed="removed lines")
    emptied = (F.col("removed lines") > 0) & (F.btrim("text", F.lit(BLANKS)) == "")
    return left.where(~emptied).drop("removed lines")
