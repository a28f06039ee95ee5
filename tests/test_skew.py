"""Joins that attach one row per key stay equal to plain joins, hot keys included."""

from pyspark.sql import functions as F

from sentvault.operators.skew import join_per_key


def test_join_per_key_equals_plain_join(spark):
    # one hot key with most rows, a few small keys, and a key missing from the small side
    big = spark.createDataFrame(
        [("hot", i, f"v{i}") for i in range(5000)] + [(f"k{j}", j, "x") for j in range(20)] + [("lost", 1, "y")],
        "k string, pos bigint, v string",
    )
    small = spark.createDataFrame([("hot", 1.5)] + [(f"k{j}", float(j)) for j in range(20)], "k string, w double")
    block = F.shiftright("pos", 7)
    for how in ("inner", "left"):
        got = sorted(tuple(r) for r in join_per_key(big, small, ["k"], block, how).select("k", "pos", "v", "w").collect())
        plain = sorted(tuple(r) for r in big.join(small, ["k"], how).select("k", "pos", "v", "w").collect())
        assert got == plain
