from datetime import datetime

from pyspark.sql import functions as F

from partnerlake.functions import (
    array_count, boundary_diff, exact_ratio, rag_status, surrogate_key, text_boolean, text_to_timestamp,
)


def test_text_to_timestamp_rules(spark):
    df = spark.createDataFrame([
        ("2025-11-27T23:06:46.799Z",), ("2025-11-27T23:06:46+00:00",), ("2025-11-27T23:06:46+02:00",),
        ("2025-11-27 23:06:46",), ("1764399510387",), ("junk",), (None,), ("99999999999999999999",),
    ], "t string")
    got = [r[0] for r in df.select(text_to_timestamp("t")).collect()]
    assert got == [
        datetime(2025, 11, 27, 23, 6, 46, 799000), datetime(2025, 11, 27, 23, 6, 46),
        datetime(2025, 11, 27, 21, 6, 46), datetime(2025, 11, 27, 23, 6, 46),
        datetime(2025, 11, 29, 6, 58, 30, 387000), None, None, None,
    ]
    # the Column form gives the same answers
    same = [r[0] for r in df.select(text_to_timestamp(F.col("t"))).collect()]
    assert same == got


def test_boundary_diff_counts_crossed_boundaries(spark):
    df = spark.createDataFrame([(datetime(2026, 6, 1, 10, 59, 59), datetime(2026, 6, 1, 11, 0, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(boundary_diff("HOUR", F.col("a"), F.col("b")).alias("h"),
                  boundary_diff("MINUTE", F.col("a"), F.col("b")).alias("m"),
                  boundary_diff("SECOND", F.col("a"), F.col("b")).alias("s"),
                  boundary_diff("HOUR", F.col("b"), F.col("a")).alias("neg"),
                  boundary_diff("DAY", F.col("a"), F.col("b")).alias("d")).collect()[0]
    assert (r.h, r.m, r.s, r.neg, r.d) == (1, 1, 2, -1, 0)


def test_exact_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (-1, 8), (0, 0), (5, None), (1005, 100000)], "a long, b long")
    got = [r[0] for r in df.select(exact_ratio(F.col("a"), F.col("b"), 100, 1)).collect()]
    assert got == [12.5, 33.3, 66.7, -12.5, None, None, 1.0]
    two = [r[0] for r in df.select(exact_ratio(F.col("a"), F.col("b"), 100, 2)).collect()]
    assert two[0] == 12.5 and two[1] == 33.33 and two[6] == 1.01


def test_rag_status(spark):
    df = spark.createDataFrame([(0.9,), (0.89,), (None,)], "v double")
    hi = [r[0] for r in df.select(rag_status(F.col("v"), 0.9)).collect()]
    lo = [r[0] for r in df.select(rag_status(F.col("v"), 0.9, higher_is_better=False)).collect()]
    assert hi == ["GREEN", "RED", "PENDING"]
    assert lo == ["GREEN", "GREEN", "PENDING"]


def test_small_helpers(spark):
    df = spark.createDataFrame([("abc", "TRUE", ["x"]), (None, "no", None)], "s string, b string, a array<string>")
    rows = df.select(surrogate_key(F.col("s")), text_boolean(F.col("b")), array_count(F.col("a"))).collect()
    assert rows[0][0] == "900150983cd24fb0d6963f7d28e17f72"
    assert (rows[0][1], rows[0][2]) == (True, 1)
    assert (rows[1][0], rows[1][1], rows[1][2]) == (None, None, 0)
