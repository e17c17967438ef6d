"""Joins of points in time with validity intervals.

A join on the key alone sends all intervals and points of a key to one task
and compares each with each. Here time is cut into bins of equal width; an
interval stands in each bin that it touches, and key and bin are joined
together. A busy key is split over as many tasks as its points span bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 16


def in_bins(points: DataFrame, spans: DataFrame, ts: str, start: str, stop: str,
            bins: int = BINS) -> tuple[DataFrame, DataFrame]:
    """Both sides with a column ``_bin`` to join on beside the key and the
    exact condition. Null bounds are open. Every point has one bin, the first
    for a null time; intervals that no point can meet are left out."""
    low, high = points.agg(F.min(F.unix_micros(ts)), F.max(F.unix_micros(ts))).first()
    low, high = low or 0, high or 0
    width = (high - low) // bins + 1

    def number(column: Column) -> Column:
        return F.floor((column - low) / width)

    first = F.greatest(F.coalesce(number(F.unix_micros(start)), F.lit(0)), F.lit(0))
    last = F.least(F.coalesce(number(F.unix_micros(stop)), F.lit(bins)), F.lit(bins))
    return (points.withColumn("_bin", F.coalesce(number(F.unix_micros(ts)), F.lit(0))),
            spans.withColumn("_first", first).withColumn("_last", last).where("_first <= _last")
            .withColumn("_bin", F.explode(F.sequence("_first", "_last"))).drop("_first", "_last"))
