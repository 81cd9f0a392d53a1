"""Rounding, percent text and text rules of the reports."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from retailbooks.functions import rules
from retailbooks.functions.numeric import percent_text, ratio, whole


def test_whole_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(D("2500.00"),), (D("-2500.00"),), (D("3500.00"),), (D("-499.99"),)],
                               "x decimal(18,2)")
    got = [r[0] for r in df.select(whole(F.col("x") / F.lit(1000))).collect()]
    assert got == [D(3), D(-3), D(4), D(0)]


def test_percent_text(spark):
    df = spark.createDataFrame([(D("12345"), D("100000")), (D("-4"), D("1000")), (D("1"), D("3"))],
                               "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(percent_text(ratio(F.col("n"), F.col("d")))).collect()]
    assert got == ["12.35%", "-0.40%", "33.33%"]


def test_text_rules(spark):
    df = spark.createDataFrame([("BK001",), ("XHPPY",), (" REVC1",), ("RASPP",)], "p string")
    got = [r[0] for r in df.select(rules.revolving_bucket(F.col("p"))).collect()]
    assert got == ["Other1", "XOtherY", " Other", "RASPP"]
    g = spark.createDataFrame([("Third Party",), ("ON-Account",), ("Same As Cash",), ("EPNI",)], "g string")
    keys = [r[0] for r in g.select(rules.plan_group_key(F.col("g"))).collect()]
    assert keys == ["Cash", "Revolving", "Same As Cash", "EPNI"]
    shown = [r[0] for r in g.select(rules.plan_group_display(rules.plan_group_key(F.col("g")))).collect()]
    assert shown == ["Cash", "Revolving", "EPNI", "EPNI"]
    f = spark.createDataFrame([("PROMO",), ("Promo",), (None,), ("OUTDR FURN",)], "f string")
    assert [r[0] for r in f.select(rules.report_family(F.col("f"))).collect()] == ["MISC", "Promo", None, "MISC"]


def test_volume_and_sign_rules(spark):
    df = spark.createDataFrame(
        [(D("0"), "STD", D("5")), (D("2"), "DRCT-01", D("5")), (D("2"), "drct-03", D("5")), (None, "STD", D("5")),
         (D("2"), None, D("5"))], "cf decimal(18,2), g string, u decimal(18,2)")
    got = [r[0] for r in df.select(rules.shipping_volume(F.col("cf"), F.col("g"), F.col("u"))).collect()]
    assert got == [0, 0, D("10.0000"), None, D("10.0000")]
    s = spark.createDataFrame([(D("-1"),), (D("0"),), (None,), (D("3"),)], "ns decimal(18,2)")
    assert [r[0] for r in s.select(rules.return_sign(F.col("ns"))).collect()] == [-1, 1, 1, 1]
