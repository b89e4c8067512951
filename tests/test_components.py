"""Connected components on chains, stars and odd rows, against a plain union of sets."""

import numpy as np

from quiver.operators.components import connected_components


def test_components_match_plain_union(spark):
    rng = np.random.default_rng(2)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(500, 500), (3, 3), (3, 4), (4, 3)]
    pairs += [(int(a), int(b)) for a, b in rng.integers(1000, 1200, size=(90, 2))]
    group = {node: node for pair in pairs for node in pair}
    for _ in group:
        before = dict(group)
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    edges = spark.createDataFrame(pairs + [(None, 1), (2, None)], "src long, dst long")
    assert {row.node: row.component for row in connected_components(edges).collect()} == group
    assert connected_components(edges.limit(0)).count() == 0
