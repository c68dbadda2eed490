from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from courtline.functions.columns import clock_seconds, ds_to_secs, is_bad_clock, lineup_key, round2_ratio


def exact_r2(n: int, d: int):
    if d <= 0:
        return None
    q = (Decimal(abs(n)) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return float(q if n >= 0 else -q)


def test_round2_ratio_matches_exact_decimal_rounding(spark):
    pairs = [(n, d) for n in range(-300, 301, 7) for d in range(0, 41)]
    pairs += [(1, 8), (-1, 8), (5, 200), (-5, 200), (12345678901, 3), (0, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.v for r in df.select("n", "d", round2_ratio(F.col("n"), F.col("d")).alias("v")).collect()}
    for n, d in pairs:
        assert got[(n, d)] == exact_r2(n, d), (n, d)


def test_clock_parsing_and_strict_check(spark):
    rows = [
        ("PT12M00.00S", 720.0, False),
        ("PT00M05.5S", 5.5, False),
        ("PT05M07S", 307.0, True),
        ("PT01M60.0S", None, True),
        ("12:00", None, True),
        (None, None, True),
        ("", None, True),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "clock string")
    out = df.select("clock", clock_seconds(F.col("clock")).alias("c"), is_bad_clock(F.col("clock")).alias("bad"))
    got = {r.clock: (r.c, r.bad) for r in out.collect()}
    for clock, seconds, bad in rows:
        assert got[clock] == (seconds, bad), clock


def test_lineup_key_orders_numerically(spark):
    df = spark.createDataFrame([([1000, 99, 5, 20, 300],)], "p array<bigint>")
    assert df.select(lineup_key(F.col("p")).alias("k")).first().k == "5-20-99-300-1000"


def test_ds_to_secs_rounds_halves_up(spark):
    df = spark.createDataFrame([(v,) for v in [0, 4, 5, 14, 15, 28800]], "ds int")
    got = [r.s for r in df.select(ds_to_secs(F.col("ds")).alias("s")).orderBy("ds").collect()]
    assert got == [0, 0, 1, 1, 2, 2880]
