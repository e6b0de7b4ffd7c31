"""Forward as-of join that matches each row to the next event with the same keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lengths of the sort intervals and the join slots, as multiples of the maximum wait.
_WAITS_PER_INTERVAL = 16
_WAITS_PER_SLOT = 2


def join_next_event(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    max_wait: int,
    salt_by: str,
) -> DataFrame:
    """Join each row to the first event between ``ready`` and ``ready + max_wait``, inclusive.

    Events have ``event_time`` and ``event_id``; ties are broken by the lowest ID. Times are
    integers. Unmatched rows get nulls.

    Each event covers the time range since the previous event, so a row matches at most one. Events
    are first deduplicated by key and time, which bounds how much any task sorts or compares.

    Both sides have ``lanes``, the number of salt buckets, which is determined by the keys. Rows are
    salted by a hash of ``salt_by``, and each key's few event ranges are replicated to every bucket.
    """
    keys = [*keys, "lanes"]
    interval_size, slot_size = (
        n * (max_wait + 1) for n in (_WAITS_PER_INTERVAL, _WAITS_PER_SLOT)
    )
    earliest = f"event_time - {max_wait}"
    intervals = f"sequence(floor(({earliest}) / {interval_size}), floor(event_time / {interval_size}))"
    slots = (
        f"sequence(floor(first_ready / {slot_size}), floor(last_ready / {slot_size}))"
    )
    window = Window.partitionBy(*keys, "stretch").orderBy("event_time")
    event_ranges_df = (
        events_df.groupBy(*keys, "event_time")
        .agg(F.expr("min(event_id) AS event_id"))
        .withColumn("stretch", F.expr(f"explode({intervals})"))
        .withColumn("previous", F.lag("event_time").over(window))
        .selectExpr(
            *(f"{key} AS event_{key}" for key in keys),
            "event_time",
            "event_id",
            f"greatest(previous + 1, {earliest}, stretch * {interval_size}) AS first_ready",
            f"least(event_time, (stretch + 1) * {interval_size} - 1) AS last_ready",
        )
        .where("first_ready <= last_ready")
        .withColumn("slot", F.expr(f"explode({slots})"))
        .withColumn("lane", F.expr("explode(sequence(0L, event_lanes - 1))"))
    )
    conditions = [f"{key} = event_{key}" for key in keys]
    conditions += [
        f"floor(ready / {slot_size}) = slot",
        "ready >= first_ready",
        "ready <= last_ready",
    ]
    conditions += [f"pmod(xxhash64({salt_by}), lanes) = lane"]
    joined_df = df.join(event_ranges_df, F.expr(" AND ".join(conditions)), "left")
    return joined_df.select(*df.columns, "event_time", "event_id")
