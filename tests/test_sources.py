import os

from pyspark.sql import functions as F

from retail_refinery.operators.lookup import NULL_KEY_SPREAD, lookup, spread_null_keys
from retail_refinery.sources.tables import OUTPUT_DIR_SETTING, output_root


def test_output_root_order(spark, tmp_path):
    assert output_root(spark, str(tmp_path)) == str(tmp_path)
    configured = spark.conf.get(OUTPUT_DIR_SETTING)
    assert output_root(spark) == configured
    spark.conf.unset(OUTPUT_DIR_SETTING)
    try:
        assert output_root(spark) == os.path.join(spark.conf.get("spark.checkpoint.dir"), "retail_refinery")
    finally:
        spark.conf.set(OUTPUT_DIR_SETTING, configured)


def test_null_keys_spread_deterministically_and_never_match(spark):
    df = spark.range(0, 5000).select(F.when(F.col("id") % 2 == 0, None).otherwise(F.col("id").cast("string")).alias("k"), "id")
    a = spread_null_keys(df, "k").where("k IS NULL").select("id", "_join_key").collect()
    b = spread_null_keys(df.repartition(7), "k").where("k IS NULL").select("id", "_join_key").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert 1 < len({r["_join_key"] for r in a}) <= NULL_KEY_SPREAD
    dim = spark.createDataFrame([(None, "x"), ("1", "one")], "k string, v string")
    out = lookup(df, dim, "k", "v")
    assert out.count() == 5000
    assert out.where("k IS NULL AND v IS NOT NULL").count() == 0
    assert out.where("k = '1'").first()["v"] == "one"
