"""Connected components against a plain search."""

from __future__ import annotations

import random

from modelyard.llm.components import connected_components


def test_components_equal_a_search(spark):
    pick = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 900)] + [(899, 20), (7, 7), (None, 3)]
    edges += [(pick.randrange(2_000, 2_300), pick.randrange(2_000, 2_300)) for _ in range(180)]
    near = {}
    for u, v in edges:
        if None not in (u, v) and u != v:
            near.setdefault(u, set()).add(v)
            near.setdefault(v, set()).add(u)
    want = {}
    for node in sorted(near):
        todo = [node] if node not in want else []
        while todo:
            one = todo.pop()
            if one not in want:
                want[one] = node
                todo += near[one]
    pick.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {r.node: r.root for r in found} == {n: r for n, r in want.items() if n != r}
    assert len(found) == len({r.node for r in found})
