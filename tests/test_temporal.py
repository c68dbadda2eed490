"""Temporal operators against brute-force versions on small built inputs."""

from courtline.operators.temporal import interval_segments, nearest_match, range_join


def brute_segments(rows):
    out = {}
    keys = {r[0] for r in rows}
    for k in keys:
        mine = [r for r in rows if r[0] == k]
        cuts = sorted({r[1] for r in mine} | {r[2] for r in mine})
        for a, b in zip(cuts, cuts[1:]):
            out[(k, a, b)] = tuple(sorted({r[3] for r in mine if r[1] <= a < r[2]}))
    return out


def test_interval_segments_matches_brute_force(spark):
    rows = [
        ("g1", 0, 100, 1),
        ("g1", 0, 50, 2),
        ("g1", 50, 100, 3),
        ("g1", 0, 100, 1),  # repeated spell
        ("g1", 120, 150, 4),  # leaves a gap 100..120 with nobody
        ("g1", 30, 30, 5),  # zero-length spell
        ("g2", 10, 20, 7),
        ("g2", 10, 20, 8),
    ]
    df = spark.createDataFrame(rows, "k string, s int, e int, m long")
    seg = interval_segments(df, ["k"], "s", "e", "m", "a", "b", "members")
    got = {(r.k, r.a, r.b): tuple(r.members) for r in seg.collect()}
    assert got == brute_segments(rows)
    assert got[("g1", 100, 120)] == ()


def test_nearest_match_breaks_ties_on_lower_id(spark):
    probes = [("g", 10), ("g", 15), ("g", 0), ("g", 100), ("h", 5), ("empty", 1)]
    cands = [("g", 10, 7), ("g", 10, 3), ("g", 20, 1), ("g", 12, 9), ("h", 5, 4), ("h", None, 2)]
    p = spark.createDataFrame(probes, "k string, t int")
    c = spark.createDataFrame(cands, "k string, ct int, cid int").where("ct is not null")
    got = {(r.k, r.t): (r.match_id, r.distance) for r in nearest_match(p, c, ["k"], "t", "ct", "cid").collect()}
    expected = {}
    for k, t in probes:
        mine = [(abs(ct - t), cid) for kk, ct, cid in cands if kk == k and ct is not None]
        if mine:
            d, cid = min(mine)
            expected[(k, t)] = (cid, d)
    assert got == expected
    # 15 is 3 from 12 (id 9) and 5 from 10/20: nearest wins over lower id.
    assert got[("g", 15)] == (9, 3)


def test_range_join_bounds(spark):
    ranges = spark.createDataFrame([("g", 1, 5, True), ("g", 5, 9, False)], "k string, lo int, hi int, first boolean")
    points = spark.createDataFrame([("g", i) for i in range(0, 11)] + [("x", 5)], "k string, p int")
    closed = {(r.lo, r.p) for r in range_join(ranges, points, ["k"], "lo", "hi", "p").collect()}
    assert closed == {(1, p) for p in range(1, 6)} | {(5, p) for p in range(5, 10)}
    half = {(r.lo, r.p) for r in range_join(ranges, points, ["k"], "lo", "hi", "p", low_inclusive="first").collect()}
    assert half == {(1, p) for p in range(1, 6)} | {(5, p) for p in range(6, 10)}
