"""Small lookups over the network and roster tables.

These feed the jobs (which vehicles to poll, which stops to pair) and are cheap: each is
a pruned scan, a filter and a distinct.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.functions.times import ntz

from transitflow.functions.tags import stop_node
from transitflow.operators.ordering import global_position


def first_agency(agencies: DataFrame) -> DataFrame:
    """The agency the jobs serve: the row with the lowest id (exactly one row)."""
    return agencies.filter(F.col("id").isNotNull()).orderBy("id").limit(1).select("id", "tag")


def first_agency_tag(agencies: DataFrame) -> str:
    """Tag of the served agency, as a literal so later filters reach the Parquet scans."""
    row = first_agency(agencies).first()
    if row is None:
        raise ValueError("agencies table is empty")
    return row["tag"]


def scope_to_agency(df: DataFrame, agencies: DataFrame, column: str = "agency_tag") -> DataFrame:
    """Rows of ``df`` belonging to the served agency (null agency rows dropped).

    The one-row agency side is broadcast into a semi-join, so ``df`` is never shuffled.
    """
    first = F.broadcast(first_agency(agencies).select(F.col("tag").alias("_agency")))
    return df.join(first, df[column] == first["_agency"], "left_semi")


def known_vehicle_ids(vehicles: DataFrame, agency_tag: str | None = None) -> DataFrame:
    """Distinct non-null ids of a roster, of one agency when ``agency_tag`` is given."""
    rows = vehicles.filter(F.col("id").isNotNull())
    if agency_tag is not None:
        rows = rows.filter(F.col("agency_tag") == F.lit(agency_tag))
    return rows.select("id").distinct()


def active_since(as_of: dt.date, num_days: int) -> dt.datetime:
    day = as_of - dt.timedelta(days=num_days - 1)
    return dt.datetime(day.year, day.month, day.day)


def active_vehicle_ids(vehicles: DataFrame, agency_tag: str, as_of: dt.date, num_days: int = 7) -> DataFrame:
    """Distinct ids last seen at or after midnight of ``as_of - (num_days - 1)`` days."""
    since = active_since(as_of, num_days)
    rows = vehicles.filter(
        (F.col("agency_tag") == F.lit(agency_tag)) & (F.col("last_seen_active") >= ntz(since))
        & F.col("id").isNotNull()
    )
    return rows.select("id").distinct()


def direction_list(directions: DataFrame, agency_tag: str) -> DataFrame:
    rows = directions.filter((F.col("agency_tag") == F.lit(agency_tag)) & F.col("tag").isNotNull())
    return rows.select(F.col("tag").alias("direction_tag")).distinct()


def stop_nodes(stops: DataFrame) -> DataFrame:
    """Each distinct stop tag with its physical node."""
    tags = stops.filter(F.col("tag").isNotNull()).select("tag").distinct()
    return tags.select("tag", stop_node(F.col("tag")).alias("node"))


def fleet_size(vehicles: DataFrame) -> DataFrame:
    return vehicles.agg(F.countDistinct("id").alias("fleet_size"))


# A plain decimal integer: optional minus sign and digits, nothing else.
INTEGER_TAG = r"^-?[0-9]+$"


def route_list(routes: DataFrame, agency_tag: str) -> DataFrame:
    """Distinct route tags with their display position.

    Numeric order when every tag is a plain integer, else code-point order of the text.
    The all-integer flag is a one-row aggregate broadcast back onto every tag.
    """
    tags = routes.filter((F.col("agency_tag") == F.lit(agency_tag)) & F.col("tag").isNotNull()).select(
        F.col("tag").alias("route_tag")
    ).distinct()
    flag = tags.agg(F.coalesce(F.bool_and(F.col("route_tag").rlike(INTEGER_TAG)), F.lit(True)).alias("_numeric"))
    flagged = tags.withColumn("_one", F.lit(1)).join(F.broadcast(flag.withColumn("_one", F.lit(1))), "_one")
    value = F.when(F.col("_numeric"), F.col("route_tag").try_cast("decimal(38,0)"))
    keyed = flagged.withColumn("_value", value)
    # Spark compares strings byte-wise in UTF-8, which is code-point order.
    ordered = global_position(keyed, [F.col("_value").asc_nulls_last(), F.col("route_tag").asc()])
    return ordered.select("route_tag", F.col("position").cast("int").alias("position"))


def stop_coords(stops: DataFrame, agency_tag: str) -> DataFrame:
    """Distinct (tag, lat, lon) of the agency's stops, numbered by latitude, longitude, then tag."""
    rows = stops.filter(F.col("agency_tag") == F.lit(agency_tag)).select("tag", "lat", "lon").distinct()
    order = [F.col("lat").asc_nulls_last(), F.col("lon").asc_nulls_last(), F.col("tag").asc_nulls_last()]
    return global_position(rows, order).select("tag", "lat", "lon", "position")
