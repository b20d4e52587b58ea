"""Document fingerprints: a Merkle tree over sections, paragraphs and sentences.

Paragraphs are a text's lines; their leaves are sentences, the long ones cut
into pieces. A section ends with a paragraph whose hash is divisible by four,
so an insertion moves no later boundary. Every node hashes its children and the
root stands for the text. A fingerprint writes the root and the leaves, grouped
as in the tree: equal texts have equal fingerprints, and two fingerprints are
as alike as the share of leaves that they have in common. Comparing two trees
from the root down finds the spans that an edit touched, without looking into
branches that are equal.

A null text counts as an empty one, and texts are hashed whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlor.llm.columns import text_key

PIECES = re.compile(r"[^.!?]{1,40}[.!?]?|[.!?]").findall
SECTION_SHARE = 4
LEAST = -2**63
RANGES_PER_TASK = 8


def tree(text: str) -> list[list[list[bytes]]]:
    """Leaf hashes by section and paragraph."""
    sections: list[list[list[bytes]]] = [[]]
    for paragraph in text.split("\n") if text else ():
        leaves = [xxhash.xxh64_digest(piece.encode()) for piece in PIECES(paragraph)]
        sections[-1].append(leaves)
        if _node(leaves)[-1] % SECTION_SHARE == 0:
            sections.append([])
    return sections if sections[-1] else sections[:-1]


def _node(children: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b"".join(children))


def _section(paragraphs: list[list[bytes]]) -> bytes:
    return _node([_node(leaves) for leaves in paragraphs])


def written_tree(sections: list[list[list[bytes]]]) -> str:
    """`root;section;section`, a section as `paragraph,paragraph` and a paragraph as 8 digits for every leaf."""
    root = _node([_section(paragraphs) for paragraphs in sections])
    return ";".join([root.hex(), *(",".join(["".join([leaf.hex()[:8] for leaf in leaves]) for leaves in paragraphs])
                                   for paragraphs in sections)])


def leaves_of(fingerprint: str) -> Counter:
    groups = re.split("[;,]", fingerprint)[1:]
    return Counter(group[at:at + 8] for group in groups for at in range(0, len(group), 8))


def likeness(a: str, b: str) -> float:
    """From 0, no common leaf, to 1, equal texts."""
    return _likeness(a, leaves_of(a), b, leaves_of(b))


def _likeness(a: str, leaves_a: Counter, b: str, leaves_b: Counter) -> float:
    if a == b:
        return 1.0
    if len(leaves_b) < len(leaves_a):
        leaves_a, leaves_b = leaves_b, leaves_a
    common = sum(min(n, leaves_b[leaf]) for leaf, n in leaves_a.items() if leaf in leaves_b)
    return 2 * common / max(1, leaves_a.total() + leaves_b.total())


def changed_spans(old: str, new: str) -> list[tuple[int, int]]:
    """Code point spans of `new` whose sections, paragraphs and leaves `old` does not hold."""
    before = tree(old)
    sections = {_section(paragraphs) for paragraphs in before}
    paragraphs_before = {_node(leaves) for paragraphs in before for leaves in paragraphs}
    leaves_before = {leaf for paragraphs in before for leaves in paragraphs for leaf in leaves}
    spans, at, lines = [], 0, iter(new.split("\n"))
    for section in tree(new):
        equal = _section(section) in sections
        for leaves, line in zip(section, lines):
            if not equal and _node(leaves) not in paragraphs_before:
                start = at
                for leaf, piece in zip(leaves, PIECES(line)):
                    if leaf not in leaves_before:
                        if spans and spans[-1][1] == start:
                            spans[-1] = (spans[-1][0], start + len(piece))
                        else:
                            spans.append((start, start + len(piece)))
                    start += len(piece)
            at += len(line) + 1
    return spans


def fingerprint(text: Column) -> Column:
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([written_tree(tree(x.as_py() or "")) for x in texts], pa.string())

    return F.arrow_udf(of_texts, "string")(text)


def _ranges(ids: DataFrame, parts: int) -> tuple[np.ndarray, dict[int, list[int]]]:
    """Bounds that cut the ids into ranges, and by a range's largest id the ranges whose last row it follows."""
    shares = [k / parts for k in range(1, parts)] or [0.5]
    bounds = np.unique(np.array(ids.agg(F.percentile_approx("rank", shares, 10 * parts + 10_000)).first()[0] or [], np.int64))
    range_of = _range_of(bounds, {})
    # One short row for each range.
    heads = (ids.select("rank", F.get(range_of("rank"), F.lit(0)).alias("range")).groupBy("range")
             .agg(F.max("rank").alias("head")).orderBy("range").collect())
    follows: dict[int, list[int]] = {}
    for here, after in zip(heads, heads[-1:] + heads[:-1]):
        follows.setdefault(after["head"], []).append(here["range"])
    return bounds, follows


def _range_of(bounds: np.ndarray, follows: dict[int, list[int]]):
    def of_ranks(ranks: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy(zero_copy_only=False)
        own = np.searchsorted(bounds, ranks).tolist()
        return pa.array([[o, *follows.get(r, ())] for o, r in zip(own, ranks.tolist())], pa.list_(pa.int32()))

    return F.arrow_udf(of_ranks, "array<int>")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each text with its edited form and with the row that follows in its range."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    previous = None
    for batch in batches:
        out = []
        for doc_id, text, part, guest in zip(*(batch.column(k) for k in range(4))):
            doc_id, text, part, guest = doc_id.as_py(), text.as_py() or "", part.as_py(), guest.as_py()
            if guest and previous is None:
                continue  # a further row with the id of the one that closed the range
            own = written_tree(tree(text))
            leaves = leaves_of(own)
            if previous:
                before_id, before, before_own, before_leaves = previous
                n = len(before) // 3
                edited = before[:len(before) - n] + text[:n]
                print_of_edited = written_tree(tree(edited))
                out.append((before_id, len(before), sha256(edited.encode()).hexdigest(), before_own, print_of_edited,
                            _likeness(before_own, before_leaves, print_of_edited, leaves_of(print_of_edited)),
                            _likeness(before_own, before_leaves, own, leaves)))
            previous = None if guest else (doc_id, text, own, leaves)
        if out:
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*out)))), pa.schema(list(zip(names, (
                pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())))))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited form of it, and how alike they are.

    The next document is that with the next smaller doc_id, after the smallest
    the one with the largest; null ids come last and rows with equal ids in the
    order of a hash of their texts. The edited form ends in the beginning of
    the next document instead of its own last third.

    Documents are dealt out in ranges of ids, and a range also gets a copy of
    the document that follows its last one, so the texts are moved once.
    """
    rank = F.coalesce(docs["doc_id"], F.lit(LEAST))
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    # Several ranges to a partition even out what hashing deals to it.
    bounds, follows = _ranges(docs.select(rank.alias("rank")), RANGES_PER_TASK * parts)
    dealt = docs.select(docs["doc_id"], docs["text"], rank.alias("rank"), text_key(docs["text"]).alias("key"),
                        F.posexplode(_range_of(bounds, follows)(rank)).alias("copy", "part"))
    ordered = (dealt.select("doc_id", "text", "part", (F.col("copy") > 0).alias("guest"), "rank", "key")
               .repartition(parts, "part").sortWithinPartitions("part", "guest", F.desc("rank"), "key"))
    return ordered.mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                              "edited_fingerprint string, near_edited double, near_next double")
