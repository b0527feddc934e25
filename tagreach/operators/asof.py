"""As-of lookup: for every probe, the latest event of its key strictly before it.

Spark has no as-of join.  A window partitioned by key alone would put every
event of a hot key (one cell can take a large share of all changes) into one
task, so the timeline of each key is cut into fixed ranges of the order column
("segments").  Inside a segment a running ``last`` finds the latest earlier
event; the state entering a segment comes from a second, much smaller pass over
one summary row per (key, segment).  Both windows are bounded by the segment
width, never by the key's total size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, probes: DataFrame, keys: list[str],
                  order: str, payload: list[str], segment_width: int = 1 << 20,
                  out: str = "state") -> DataFrame:
    """Attach to each probe the latest event with equal keys and smaller order.

    ``events`` has ``keys``, ``order`` and the ``payload`` columns; ``probes``
    has ``keys`` and ``order`` plus any other columns, which are kept.  Orders
    must be unique across events and probes of one key.  The result is
    ``probes`` with a struct column ``out`` holding ``order`` and ``payload``
    of the latest earlier event, null when there is none.
    """
    seg = F.floor(F.col(order) / F.lit(segment_width)).cast("long")
    ev_struct = F.struct(F.col(order).alias("order"), *[F.col(c) for c in payload])
    null_ev = F.lit(None).cast(events.select(ev_struct.alias("s")).schema["s"].dataType)
    probe_cols = [c for c in probes.columns if c not in keys and c != order]

    probe_payload = (F.struct(*[F.col(c) for c in probe_cols]) if probe_cols
                     else F.lit(None).cast("string"))
    pr = probes.select(*keys, F.col(order).alias("_t"), seg.alias("_seg"),
                       null_ev.alias("_ev"), F.lit(True).alias("_probe"),
                       probe_payload.alias("_p"))
    ev = events.select(*keys, F.col(order).alias("_t"), seg.alias("_seg"),
                       ev_struct.alias("_ev"), F.lit(False).alias("_probe"),
                       F.lit(None).cast(pr.schema["_p"].dataType).alias("_p"))
    timeline = ev.unionByName(pr)

    # Latest event inside the probe's own segment.
    w_in = (Window.partitionBy(*keys, "_seg").orderBy("_t")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (timeline
             .withColumn("_in", F.last("_ev", ignorenulls=True).over(w_in))
             .where("_probe"))

    # State entering each segment: last event of all earlier segments.
    seg_last = (events.select(*keys, seg.alias("_seg"), ev_struct.alias("_ev"))
                .groupBy(*keys, "_seg").agg(F.max("_ev").alias("_ev"))
                .withColumn("_probe", F.lit(False)))
    probe_segs = (probes.select(*keys, seg.alias("_seg")).distinct()
                  .withColumn("_ev", null_ev).withColumn("_probe", F.lit(True)))
    # A probe row sorts before the summary of its own segment, so it only
    # sees earlier segments.
    w_seg = (Window.partitionBy(*keys).orderBy("_seg", F.col("_probe").desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = (seg_last.unionByName(probe_segs)
             .withColumn("_carry", F.last("_ev", ignorenulls=True).over(w_seg))
             .where("_probe").select(*keys, "_seg", "_carry"))

    joined = local.join(carry, [*keys, "_seg"], "left")
    result = joined.select(
        *keys, F.col("_t").alias(order),
        *[F.col(f"_p.{c}").alias(c) for c in probe_cols],
        F.coalesce("_in", "_carry").alias(out))
    return result
