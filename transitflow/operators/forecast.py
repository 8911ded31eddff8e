"""Forecasting the time to the next stop from past trips, corrected by how the running trip has gone so far.

A forecast starts from the stretch's usual time. Three signals adjust it: how this hour differs from
the usual, how far the trip's last stretch was off, and how far all its earlier ones were on
average. Their weights are fitted by least squares on the training days; only a table of sums the size
of the weights reaches the driver.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitflow.operators.arrivals import GROUP

SIGNALS = ["by_hour", "last_off", "mean_off"]
STRETCH = ["direction_tag", "from_order"]
# An hour's own mean counts fully only with many more trips than this.
PRIOR_TRIPS = 10.0


def _signals(stretches: DataFrame, first_day: dt.date) -> DataFrame:
    """``stretches`` with the usual time and the signals, from days before ``first_day`` and the trip's own earlier stretches only.

    A training row takes no part in its own means; otherwise rare hours would look far more telling than they are.
    """
    past = F.col("service_date") < F.lit(first_day)
    sums = lambda name: [F.sum("travel_s").alias(f"{name}_sum"), F.count(F.lit(1)).alias(f"{name}_n")]
    learned = stretches.filter(past)
    known = stretches.join(learned.groupBy(*STRETCH).agg(*sums("_usual")), STRETCH, "left").join(
        learned.groupBy(*STRETCH, "hour").agg(*sums("_hour")), [*STRETCH, "hour"], "left").join(F.broadcast(learned.agg(F.avg("travel_s").alias("_all"))))
    others = lambda name: F.coalesce(F.col(name), F.lit(0)) - F.when(past, F.col("travel_s") if name.endswith("sum") else F.lit(1)).otherwise(F.lit(0))
    known = known.withColumn("usual_s", F.coalesce(F.try_divide(others("_usual_sum"), others("_usual_n")), "_all", F.lit(0.0)))
    hourly = (others("_hour_sum") + PRIOR_TRIPS * F.col("usual_s")) / (others("_hour_n") + PRIOR_TRIPS)
    off = F.col("travel_s") - F.col("usual_s")
    so_far = Window.partitionBy(*GROUP).orderBy("from_order")
    zero = F.lit(0.0)
    # A frame of orders ends before this one, so stretches that share an order don't see each other.
    return known.withColumn("by_hour", F.coalesce(hourly - F.col("usual_s"), zero)).withColumns({
        "last_off": F.coalesce(F.avg(off).over(so_far.rangeBetween(-1, -1)), zero),
        "mean_off": F.coalesce(F.avg(off).over(so_far.rangeBetween(Window.unboundedPreceding, -1)), zero),
    }).drop("_usual_sum", "_usual_n", "_hour_sum", "_hour_n", "_all")


def forecast_travel_times(stretches: DataFrame, first_day: dt.date) -> DataFrame:
    """Forecast every row of ``stretches`` (see ``travel_times.stretch_times``) from ``first_day`` on, learning from earlier days.

    Times of 0 or less are estimation noise and are left out. A stretch without history starts from the mean of all.
    """
    real = stretches.filter("travel_s > 0")
    rows = _signals(real, first_day)
    training = rows.filter(F.col("service_date") < F.lit(first_day)).withColumn("off", F.col("travel_s") - F.col("usual_s"))
    names = [*SIGNALS, "off"]
    sums = training.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)).alias(f"{a}*{b}") for a in SIGNALS for b in names]).first()
    table = np.array(list(sums), float).reshape(len(SIGNALS), len(names))
    # The small ridge keeps the weights finite when a signal never varies.
    weights = np.linalg.solve(table[:, :-1] + np.eye(len(SIGNALS)), table[:, -1])
    forecast = F.col("usual_s")
    for name, weight in zip(SIGNALS, weights.tolist()):
        forecast = forecast + F.lit(weight) * F.col(name)
    return rows.filter(F.col("service_date") >= F.lit(first_day)).select(
        *GROUP, "from_order", "from_stop", "to_stop", "service_date", "travel_s", F.greatest(forecast, F.lit(0.0)).alias("forecast_s"))
