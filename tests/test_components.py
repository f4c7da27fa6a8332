"""Components of long chains, stars and loose ends."""

from cellflow.operators.components import connected_components


def components(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    rows = connected_components(df).collect()
    assert len(rows) == len({r["vertex"] for r in rows})
    return {r["vertex"]: r["component"] for r in rows}


def test_descending_chain_of_200(spark):
    chain = [0, *range(200, 0, -1)]
    got = components(spark, list(zip(chain, chain[1:])))
    assert got == {v: 0 for v in range(201)}


def test_stars_loops_nulls_and_repeats(spark):
    edges = [(5, v) for v in range(6, 40)] + [(1, 2), (2, 1), (1, 2), (9, 9), (77, 77), (None, 3)]
    got = components(spark, edges)
    assert got == {**{v: 5 for v in range(5, 40)}, 1: 1, 2: 1, 77: 77}


def test_no_edges(spark):
    assert components(spark, []) == {}
