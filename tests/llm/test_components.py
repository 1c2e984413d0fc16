"""Connected components against a union of sets on one machine."""

import random

import pytest

from tallyspark.llm.components import components


def expected(edges):
    """Every node of an edge between different nodes, with the smallest node it reaches."""
    least = {x: x for edge in edges for x in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return {x: low for x, low in least.items() if x != low}


def random_edges():
    rng = random.Random(5)
    return [(rng.randrange(120), rng.randrange(120)) for _ in range(90)]


@pytest.mark.parametrize("edges", [
    [],
    [(3, 3)],
    [(9, 1), (8, 1), (1, 9)],
    [(i, i + 1) for i in range(20)],
    [(5, 1), (5, 2), (6, 2), (6, 3), (-4, 3)],
    random_edges(),
], ids=["none", "itself", "star", "chain", "zigzag", "random"])
def test_every_node_finds_the_smallest_of_its_component(spark, edges):
    found = components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert len(found) == len({row.node for row in found})
    assert {row.node: row.component for row in found} == expected(edges)
