"""Components against a plain union of sets on small graphs."""

import random

from souk.operators.components import linked_components


def components(links):
    group = {}
    for a, b in links:
        if a is None or b is None or a == b:
            continue
        joined = group.get(a, {a}) | group.get(b, {b})
        for node in joined:
            group[node] = joined
    return {node: min(g) for node, g in group.items()}


def test_chains_stars_and_odd_links(spark):
    shuffled = random.Random(1)
    chain = list(range(100, 160))
    shuffled.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(7, i) for i in range(8, 30)] + [(1, 1), (None, 3), (4, 5), (4, 5), (5, 4)]
    links += [(shuffled.randrange(1000, 1100), shuffled.randrange(1000, 1100)) for _ in range(60)]
    found = linked_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == components(links)
    assert len(found) == len(components(links))


def test_no_links(spark):
    assert linked_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
