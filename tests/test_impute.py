"""Group fills and cohort overwrite on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from indicata.operators import impute


def _frame(spark):
    # Rows made up for the test: one normal group, one all-null group, null keys.
    rows = [
        ("a", "g1", "x", 1.0), ("b", "g1", "x", 2.0), ("c", "g1", "x", 3.0),
        ("d", "g1", "x", 10.0), ("e", "g1", "x", None),
        ("f", "g2", "x", None), ("g", "g2", "x", None),
        ("h", None, "x", None), ("i", None, "x", 7.0),
    ]
    return spark.createDataFrame(rows, "id string, g string, s string, v double")


def _values(df):
    return {r["id"]: r["v"] for r in df.collect()}


def test_group_mean_fill(spark):
    out = _values(impute.impute_group_mean(_frame(spark), ["v"], ["g"]))
    assert out["e"] == 4.0
    assert out["a"] == 1.0 and out["d"] == 10.0
    assert out["f"] is None and out["g"] is None
    assert out["h"] is None and out["i"] == 7.0


def test_group_median_fill(spark):
    out = _values(impute.impute_group_median(_frame(spark), ["v"], ["g", "s"]))
    assert out["e"] == 2.5
    assert out["f"] is None and out["h"] is None


def test_approximate_median_is_a_group_value(spark):
    out = _values(impute.impute_group_median(_frame(spark), ["v"], ["g"], approximate=True))
    assert out["e"] in {2.0, 3.0}


def test_fill_is_idempotent_and_order_free(spark):
    df = _frame(spark)
    once = impute.impute_group_mean(df, ["v"], ["g"])
    twice = impute.impute_group_mean(once, ["v"], ["g"])
    shuffled = impute.impute_group_mean(df.repartition(5).orderBy(F.rand(3)), ["v"], ["g"])
    assert _values(once) == _values(twice) == _values(shuffled)


def test_global_mean_fill(spark):
    out = _values(impute.impute_global_mean(_frame(spark), ["v"]))
    assert out["e"] == (1 + 2 + 3 + 10 + 7) / 5


def test_statistics_from_another_population(spark):
    df = _frame(spark)
    base = df.filter(F.col("id") != "d")
    out = _values(impute.impute_group_mean(df, ["v"], ["g"], base=base))
    assert out["e"] == 2.0


def test_cohort_overwrite(spark):
    rows = [("p", "c", 2.0), ("q", "c", 4.0), ("t", "c", 9.0), ("u", "other", 100.0)]
    df = spark.createDataFrame(rows, "id string, region string, v double")
    out = _values(impute.overwrite_from_cohort(df, ["v"], F.col("id") == "t",
                                               F.col("region") == "c"))
    assert out == {"p": 2.0, "q": 4.0, "t": 5.0, "u": 100.0}


def test_cohort_without_values_gives_null(spark):
    df = spark.createDataFrame([("t", "c", None), ("u", "d", 3.0)], "id string, region string, v double")
    out = _values(impute.overwrite_from_cohort(df, ["v"], F.col("id") == "t", F.col("region") == "c"))
    assert out == {"t": None, "u": 3.0}
