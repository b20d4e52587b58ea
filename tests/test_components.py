"""Connected components against a union-find over small graphs."""

import random

from parlor.functions.components import connected_components


def expected(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {x: find(x) for x in list(root)}


def test_random_graph_and_long_chain(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(1000 + i, 1001 + i) for i in range(200)] + [(5000, 5000 + i) for i in range(1, 60)]
    links += [(7, 7), (None, 3), (4, None)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == expected(links)
    assert len(found) == len({r.node for r in found})


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
