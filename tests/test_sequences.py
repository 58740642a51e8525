"""The day-bucketed previous/next value equals a plain window over the whole key, on
generated rows with a hot key, NULL key parts, NULL values and ties across days."""

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import normalise
from partnerlake.operators.sequences import cut_into_ranges, shift_within_buckets


def _rows(seed: int, n: int = 600):
    rnd = random.Random(seed)
    start = datetime(2026, 1, 1)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", None])
        sub = rnd.choice(["x", None])
        ts = start + timedelta(hours=rnd.randint(0, 24 * 20))
        out.append((key, sub, ts, rnd.choice([None, 1, 2, 3]), f"id{i:04d}", rnd.choice(["P", "Q", None])))
    return out


def test_matches_plain_window(spark):
    schema = "k string, s string, ts timestamp_ntz, off bigint, id string, v string"
    df = spark.createDataFrame(_rows(3), schema).withColumn("day", F.to_date("ts"))
    order = ["ts", "off", "id"]
    asc = [F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy("k", "s").orderBy(*asc)
    want_prev = df.select("id", F.lag("v").over(w).alias("p"), (F.row_number().over(w) > 1).alias("e"))
    got_prev = shift_within_buckets(df, ["k", "s"], order, "v", "day", "p", -1).select("id", "p", F.col("p_exists").alias("e"))
    assert normalise(got_prev.collect()) == normalise(want_prev.collect())
    wd = Window.partitionBy("k", "s").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    want_next = df.select("id", F.lag("v").over(wd).alias("n"), (F.row_number().over(wd) > 1).alias("e"))
    got_next = shift_within_buckets(df, ["k", "s"], order, "v", "day", "n", +1).select("id", "n", F.col("n_exists").alias("e"))
    assert normalise(got_next.collect()) == normalise(want_next.collect())


def test_one_busy_minute_is_spread_over_ranges(spark):
    """A key with most rows, all of one minute: no range holds more than its share, and the
    previous value is still that of a plain window."""
    start = datetime(2026, 1, 1, 12)
    rows = [("hot", start + timedelta(milliseconds=i * 7919 % 60000), f"id{i:05d}", i % 5 or None) for i in range(4000)]
    rows += [(None, start, f"other{i}", i) for i in range(50)] + [("hot", None, "no time", 1)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id string, v int")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # would join ranges of so few rows
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        ranged = cut_into_ranges(df, ["k"], ["ts", "id"])
    finally:
        spark.conf.set(setting, before)
    sizes = Counter((r.k, r._range) for r in ranged.collect())
    assert len(sizes) >= 8 and max(sizes.values()) < 1000
    plain = Window.partitionBy("k").orderBy(F.col("ts").asc_nulls_first(), "id")
    want = df.select("id", F.lag("v").over(plain).alias("p"), (F.row_number().over(plain) > 1).alias("e"))
    got = shift_within_buckets(ranged, ["k"], ["ts", "id"], "v", "_range", "p")
    assert normalise(got.select("id", "p", F.col("p_exists").alias("e")).collect()) == normalise(want.collect())
    assert cut_into_ranges(df.limit(0), ["k"], ["ts"]).count() == 0
