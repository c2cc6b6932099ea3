import numpy as np
import pytest

from tablewright.operators.quantiles import column_quantiles, grouped_quantiles


def test_matches_linear_interpolation(spark):
    rng = np.random.default_rng(4)
    a = rng.integers(0, 50, size=997).astype(float)
    b = rng.normal(size=401)
    rows = [(float(x), None) for x in a] + [(None, float(y)) for y in b] + [(1.0, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    qs = [0.0, 0.25, 1 / 3, 0.5, 0.75, 0.9, 1.0]
    for bound in (10, 1_000_000):  # distributed path, then the buffered path
        got = column_quantiles(df, ["a", "b"], qs, max_buffered=bound)
        for name, values in (("a", np.append(a, 1.0)), ("b", b)):
            want = np.quantile(values, qs)
            assert np.allclose(got[name], want), (name, bound)


def test_small_and_grouped(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("x", 3.0), ("x", 10.0), ("y", 5.0), ("z", None)], "g string, v double")
    got = {(r.g, r.q): r.quantile for r in grouped_quantiles(df, "g", "v", [0.5, 0.75]).collect()}
    assert got[("x", 0.5)] == pytest.approx(2.5) and got[("x", 0.75)] == pytest.approx(4.75)
    assert got[("y", 0.5)] == 5.0 and ("z", 0.5) not in got


def test_group_table_both_paths(spark):
    from tablewright.operators.quantiles import group_quantile_table

    rng = np.random.default_rng(9)
    rows = [("a" if i % 3 else "b", float(v)) for i, v in enumerate(rng.normal(size=600))] + [(None, 1.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.25, 0.5, 0.75]
    want = {g: np.quantile([v for gg, v in rows if gg == g and v is not None], qs) for g in ("a", "b")}
    for bound in (5, 1_000_000):
        got = {r.g: r.q for r in group_quantile_table(df, "g", "v", qs, max_buffered=bound).collect()}
        assert set(got) == {"a", "b"}
        for g in ("a", "b"):
            assert np.allclose(got[g], want[g]), (g, bound)
