import numpy as np
import pandas as pd

from cellspark.functions.quantiles import column_quantiles, exact_quantiles, interpolated


def test_exact_quantiles_match_numpy_with_ties_and_small_groups(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, n in [("a", 5000), ("b", 1), ("c", 2), ("d", 700)]:
        vals = rng.integers(0, 40, n).astype(float) if g != "d" else rng.normal(size=n)
        rows += [(g, float(v)) for v in vals]
    rows += [("a", None)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["g", "value"]))
    probs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    # a tiny accuracy forces wide brackets and exercises the rank recovery
    for acc in (20, 100000):
        got = {r.g: r for r in exact_quantiles(df, probs, ["g"], accuracy=acc).collect()}
        for g in "abcd":
            vals = [v for gg, v in rows if gg == g and v is not None]
            assert got[g].n == len(vals)
            for i, p in enumerate(probs):
                want = float(np.quantile(vals, p))
                assert abs(got[g][f"q{i}"] - want) < 1e-12, (g, p, acc)


def test_column_quantiles_pooled(spark):
    pdf = pd.DataFrame({"x": [1.0, 2.0, None, 4.0, 10.0], "y": [None, None, None, None, None]})
    df = spark.createDataFrame(pdf, "x double, y double")
    got = column_quantiles(df, ["x", "y"], [0.25, 0.5])
    assert got["x"] == [interpolated(pdf.x.tolist(), 0.25), interpolated(pdf.x.tolist(), 0.5)]
    assert got["y"] == [None, None]


def test_a_million_rows_of_three_values(spark):
    """Rounded values make brackets full of equal rows; only counts of them leave a task."""
    long = spark.range(1_000_000).selectExpr("cast(id % 3 as double) value", "id % 2 = 0 as even")
    rows = {r.even: r for r in exact_quantiles(long, [0.1, 0.5, 0.9], ["even"]).collect()}
    assert all((r.n, r.q0, r.q1, r.q2) == (500_000, 0.0, 1.0, 2.0) for r in rows.values())
