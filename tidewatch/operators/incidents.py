"""Grouping events that follow one another closely into incidents.

An incident may hold any number of events, and one source may hold most of them.
So events are first added up per source and time slot, where a slot is as long as
the greatest gap: events of one slot always belong together.  Only those sums,
whose number depends on the time covered and not on the events, are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.sources.tables import broadcast_if_small, materialise


def with_incidents(events: DataFrame, group: str, time: str, gap_seconds: int,
                   out: str = "incident_start") -> DataFrame:
    """Add to each event the time of the first event of its incident.

    An event belongs to the incident of the event before it in its ``group`` (null
    is a group) if it comes at most ``gap_seconds`` later.  Events without a time
    form one incident of their own per group, whose start is null.  ``events`` is
    read twice.
    """
    gap = gap_seconds * 1_000_000
    slot = F.floor(F.unix_micros(time) / F.lit(gap))
    sums = events.groupBy(F.col(group).alias("_group"), slot.alias("_slot")).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"))
    in_order = Window.partitionBy("_group").orderBy("_slot")
    apart = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order)) > gap
    # A slot that begins an incident carries its time on to the slots that continue it.
    sums = sums.withColumn("_begin", F.when(F.coalesce(apart, F.lit(True)), F.col("_first")))
    slots = materialise(sums.select("_group", "_slot", F.last("_begin", ignorenulls=True).over(in_order).alias(out)),
                        "incident-slots")
    keyed = events.withColumn("_at", slot)
    return keyed.join(broadcast_if_small(slots), F.col(group).eqNullSafe(F.col("_group"))
                      & F.col("_at").eqNullSafe(F.col("_slot"))).drop("_at", "_group", "_slot")
