"""Boilerplate removal against a plain Python version."""

import random
from collections import defaultdict

from parlor.llm import lines

SCHEMA = "doc_id long, text string, source string, line string, id string, cut string"
BLANKS = " \t\n\x0b\f\r"


def plain(rows, min_sites):
    sites, ids = defaultdict(set), defaultdict(set)
    for i, text, site, *_ in rows:
        for line in (text or "").split("\n"):
            sites[line.strip(BLANKS)].add(site)
            if i is not None:
                ids[line.strip(BLANKS)].add(i)
    out = []
    for i, text, site, *_ in rows:
        if text is None:
            out.append((i, None, 0))
            continue
        all_lines = text.split("\n")
        kept = [x for x in all_lines if not (key := x.strip(BLANKS)) or len(sites[key]) < min_sites
                or i == min(ids[key], default=None)]
        out.append((i, "\n".join(kept), len(all_lines) - len(kept)))
    return sorted(out, key=repr)


def made_rows():
    rng = random.Random(1)
    rows = []
    for i in range(150):
        body = [f"own {i} {k}" for k in range(rng.randrange(3))]
        body += [f" shared {rng.randrange(40)}\t" for _ in range(rng.randrange(4))] + ["", " "] * rng.randrange(2)
        rng.shuffle(body)
        rows.append((i, "\n".join(body), rng.choice([None, *"abcdefgh"]), "x", "y", "z"))
    long_text = "\n".join(f"part {k}" for k in range(5000))
    rows += [(900 + k, long_text, f"s{k}", None, None, None) for k in range(6)]
    return rows + [(7, None, "a", "", "", ""), (None, "shared 1\nown", "q", "", "", ""), rows[3], rows[3]]


def test_matches_plain_version(spark):
    rows = made_rows()
    found = lines.remove_shared_lines(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", "), "removed_lines"]
    assert sorted(((r.doc_id, r.text, r.removed_lines) for r in found.collect()), key=repr) == plain(rows, 5)


def test_emptied_documents_go(spark):
    rows = [(i, "All rights reserved", f"s{i}") for i in range(6)] + [(9, "", "s9"), (10, "fine", "s1"), (11, None, None)]
    kept = lines.keep_unshared(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert kept.columns == ["doc_id", "text", "source"]
    assert {r.doc_id for r in kept.collect()} == {0, 9, 10, 11}


def test_no_rows(spark):
    assert lines.remove_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0
