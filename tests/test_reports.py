"""Reports without reference SQL, against exact versions."""

from pyspark.sql import functions as F

from courtline.plans import reports
from courtline.plans.analysis import LineupAnalysis


def test_approx_lineups_used_is_close_to_exact(spark, data_dir):
    a = LineupAnalysis.of_folder(spark, f"{data_dir}/sf0.01")
    approx = reports.approx_lineups_used(a.stints, a.schedule)
    cols = approx.columns
    count_col = [c for c in cols if c not in ("team_id", "season")][0]
    exact = (
        a.stints.join(reports.game_seasons(a.schedule), "game_id")
        .groupBy("team_id", "season")
        .agg(F.count_distinct("lineup_hash").alias("exact"))
    )
    rows = approx.join(exact, ["team_id", "season"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r[count_col] is not None and r.exact is not None
        # Relative standard deviation 1%; the estimate must stay within 5% of the exact count.
        assert abs(r[count_col] - r.exact) <= 0.05 * r.exact, r


def test_large_groups_use_the_estimate_within_bound(spark):
    # Built rows: team 1 uses 5000 distinct lineups over 50 games, team 2 uses 7 (repeated).
    stints = spark.range(20000).select(
        (F.col("id") % 50).cast("int").alias("game_id"),
        F.when(F.col("id") < 19000, F.lit(1)).otherwise(F.lit(2)).cast("long").alias("team_id"),
        F.when(F.col("id") < 19000, (F.col("id") % 5000).cast("string"))
        .otherwise((F.col("id") % 7).cast("string"))
        .alias("lineup_hash"),
    )
    schedule = spark.range(50).select(
        F.lpad(F.col("id").cast("string"), 10, "0").alias("GAME_ID"), F.lit("2024-25").alias("season")
    )
    got = {r.team_id: r.lineups_estimate for r in reports.approx_lineups_used(stints, schedule).collect()}
    assert got[2] == 7.0
    assert abs(got[1] - 5000) <= 0.05 * 5000
