"""Generic temporal operators over keyed intervals and points.

These know nothing about basketball: callers pass key and time column names.
Each is a composition of built-in DataFrame operations (distinct, windows
partitioned by the key, equi-joins on the key with a range residual), so the
work is spread over partitions by key and every per-key step is linear in the
key's rows.  When the inputs are already hash-partitioned on a prefix of the
key, none of these adds an exchange of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interval_segments(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    member: str,
    seg_start: str = "seg_start",
    seg_end: str = "seg_end",
    members: str = "members",
) -> DataFrame:
    """Cut each key's time line at every interval edge and list who covers each piece.

    For each key, every distinct ``start`` and ``end`` value is a cut; each
    pair of consecutive cuts is one segment ``[seg_start, seg_end)``.  A
    segment's ``members`` are the ascending distinct ``member`` values whose
    interval has ``start <= seg_start < end``; gaps get an empty array.
    Intervals with a NULL edge are the caller's to exclude.
    """
    keys = list(keys)
    iv = intervals.select(*keys, F.col(start).alias("_s"), F.col(end).alias("_e"), F.col(member).alias("_m"))
    cuts = iv.select(*keys, F.explode(F.array("_s", "_e")).alias(seg_start)).distinct()
    order = Window.partitionBy(*keys).orderBy(seg_start)
    segments = cuts.withColumn(seg_end, F.lead(seg_start).over(order)).where(F.col(seg_end).isNotNull())
    cover = (F.col("_s") <= F.col(seg_start)) & (F.col(seg_start) < F.col("_e"))
    joined = segments.alias("g").join(
        iv.alias("i"),
        on=[F.col(f"g.{k}") == F.col(f"i.{k}") for k in keys] + [cover],
        how="left",
    )
    # The keys keep their identity (no alias), by which a checkpoint of the result remembers its partitioning.
    return joined.groupBy(*[F.col(f"g.{k}") for k in keys], F.col(seg_start), F.col(seg_end)).agg(
        F.sort_array(F.collect_set("_m")).alias(members)
    )


def nearest_match(
    probes: DataFrame,
    candidates: DataFrame,
    partition_keys: Sequence[str],
    probe_time: str,
    cand_time: str,
    cand_id: str,
    match_id: str = "match_id",
    distance: str = "distance",
) -> DataFrame:
    """For every probe row, the candidate of the same partition nearest in time.

    Either direction counts and no tolerance applies; equal distances go to
    the lower ``cand_id``.  Returns the probe's columns plus ``match_id`` and
    ``distance`` (absolute time difference).  Probes in partitions without
    candidates get no row.

    Done with two running windows over the union of probes and candidates
    (one ascending, one descending in time), each carrying the latest
    candidate seen, so every partition is sorted twice and scanned linearly;
    no probe is compared with more than two candidates.
    """
    keys = list(partition_keys)
    probe_cols = [c for c in probes.columns]
    cands = candidates.groupBy(*keys, F.col(cand_time).alias("_t")).agg(F.min(cand_id).alias("_cid"))
    probe_rows = probes.select(
        *keys,
        F.struct(*[F.col(c) for c in probe_cols]).alias("_probe"),
        F.col(probe_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(cands.schema["_cid"].dataType).alias("_cid"),
    )
    cand_rows = cands.select(
        *keys,
        F.lit(None).cast(probe_rows.schema["_probe"].dataType).alias("_probe"),
        "_t",
        F.lit(0).alias("_kind"),
        "_cid",
    )
    both = probe_rows.unionByName(cand_rows)
    seen = F.when(F.col("_kind") == 0, F.struct(F.col("_t").alias("t"), F.col("_cid").alias("id")))
    up = Window.partitionBy(*keys).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_t").desc(), F.col("_kind"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    marked = both.withColumn("_before", F.last(seen, ignorenulls=True).over(up)).withColumn(
        "_after", F.last(seen, ignorenulls=True).over(down)
    )
    probes_only = marked.where(F.col("_kind") == 1)
    d_before = F.col("_t") - F.col("_before.t")
    d_after = F.col("_after.t") - F.col("_t")
    # Order each side as (distance, id) and take the smaller.
    best = F.least(
        F.when(F.col("_before").isNotNull(), F.struct(d_before.alias("d"), F.col("_before.id").alias("id"))),
        F.when(F.col("_after").isNotNull(), F.struct(d_after.alias("d"), F.col("_after.id").alias("id"))),
    )
    return (
        probes_only.withColumn("_best", best)
        .where(F.col("_best").isNotNull())
        .select("_probe.*", F.col("_best.id").alias(match_id), F.col("_best.d").alias(distance))
    )


def range_join(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    low: str,
    high: str,
    point: str,
    low_inclusive: bool | str = True,
) -> DataFrame:
    """Attach to every range row all point rows of the same key inside the range.

    The join is an equi-join on ``keys`` with ``low <= point <= high`` as a
    residual, so Spark plans it as a sort-merge (or broadcast) join keyed on
    ``keys``: the residual is only evaluated within one key.  With
    ``low_inclusive=False`` the range is ``(low, high]``; a column name may be
    passed instead to choose per row (true means closed at ``low``).
    Point columns named like range columns must be renamed by the caller.
    """
    keys = list(keys)
    r = ranges.alias("r")
    p = points.alias("p")
    lo = F.col(f"r.{low}")
    hi = F.col(f"r.{high}")
    x = F.col(f"p.{point}")
    if isinstance(low_inclusive, str):
        low_ok = F.when(F.col(f"r.{low_inclusive}"), lo <= x).otherwise(lo < x)
    elif low_inclusive:
        low_ok = lo <= x
    else:
        low_ok = lo < x
    cond = [F.col(f"r.{k}") == F.col(f"p.{k}") for k in keys] + [low_ok, x <= hi]
    point_cols = [F.col(f"p.{c}") for c in points.columns if c not in keys]
    return r.join(p, on=cond, how="inner").select("r.*", *point_cols)
