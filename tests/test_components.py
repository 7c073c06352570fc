"""Connected components against union-find."""

import random

from ferry.operators.components import components


def plain(edges):
    up = {}

    def top(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x
    for a, b in edges:
        a, b = top(a), top(b)
        up[max(a, b)] = min(a, b)
    return {x: top(x) for x in up}


def test_chain_star_and_random(spark):
    r = random.Random(1)
    chain = list(range(300))
    r.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((1000, 1001 + i) for i in range(200)), (5000, 5000)]
    edges += [(r.randrange(2000, 2600), r.randrange(2000, 2600)) for _ in range(260)]
    df = spark.createDataFrame(edges + edges[:9] + [(None, 3)], "a long, b long")
    assert {x.node: x.comp for x in components(df).collect()} == plain(edges)
    assert components(df.limit(0)).collect() == []
