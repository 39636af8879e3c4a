import random

import pytest
from pyspark.sql import functions as F

from retail_refinery.operators.quantiles import exact_quantiles


def brute(values, p):
    xs = sorted(values)
    pos = p * (len(xs) - 1)
    lo, hi = int(pos // 1), -int(-pos // 1)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


@pytest.mark.parametrize("partitions", [1, 7, 32])
def test_matches_brute_force_on_a_hot_group(spark, partitions):
    rng = random.Random(7)
    hot = [float(rng.randint(0, 40)) for _ in range(5000)]
    rows = [("hot", v) for v in hot] + [("one", 3.0), ("pair", 1.0), ("pair", 2.0), ("empty", None), (None, 4.0), (None, 6.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(partitions)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r["g"]: (r["n"], r["q"]) for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    assert "empty" not in got
    for g, vals in {"hot": hot, "one": [3.0], "pair": [1.0, 2.0], None: [4.0, 6.0]}.items():
        n, q = got[g]
        assert n == len(vals)
        assert q == pytest.approx([brute(vals, p) for p in probs])


def test_global_quantiles_agree_with_spark_percentile(spark):
    df = spark.range(0, 1001).select((F.col("id") * 0.37 % 11).alias("v"))
    got = exact_quantiles(df, [], "v", [0.25, 0.5, 0.75]).first()["q"]
    ref = df.agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))).first()[0]
    assert got == pytest.approx(ref)


def test_answers_do_not_depend_on_reused_shuffles(spark):
    """Skewed values over many partitions, beside a column with one value only."""
    values = F.when(F.col("id") % 3 == 0, 7.0).otherwise(F.exp(F.col("id") % 50021 / 3000.0))
    df = spark.range(0, 200_000, 1, 50).select(values.alias("v"), F.lit(1.0).alias("same"))
    probs = [0.25, 0.5, 0.75]
    expected = df.agg(F.percentile("v", F.array(*[F.lit(p) for p in probs]))).first()[0]
    settings = {"spark.sql.exchange.reuse": "false", "spark.sql.shuffle.partitions": "50"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        assert exact_quantiles(df, [], "v", probs).first()["q"] == pytest.approx(expected, rel=1e-12)
        assert exact_quantiles(df, [], "same", probs).first()["q"] == [1.0] * 3
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_infinite_and_huge_values(spark):
    rows = [("inf", float("-inf")), ("inf", 1.0), ("inf", float("inf")), ("huge", -1.7e308), ("huge", 0.0), ("huge", 1.7e308)]
    got = {r["g"]: r["q"] for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", [0.0, 0.5, 1.0]).collect()}
    assert got == {"inf": [float("-inf"), 1.0, float("inf")], "huge": [-1.7e308, 0.0, 1.7e308]}
