"""Landing tables of archived feed responses.

Each row is one HTTP response of the vehicle-tracking feed: the endpoint called, the
request arguments (agency, route, vehicle), the fetch time and the raw JSON body.
``location_feed`` holds the per-vehicle and per-route location polls, ``network_feed``
the route lists, route configurations, schedules and notices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.sources.tables import load_table

FEED_COLUMNS = ["response_id", "endpoint", "agency_tag", "route_tag", "vehicle_id", "fetched_at", "body"]


def landing_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landing table with the common column layout (``vehicle_id`` null for network rows)."""
    df = load_table(spark, root, name)
    if "vehicle_id" not in df.columns:
        df = df.withColumn("vehicle_id", F.lit(None).cast("string"))
    return df.select(*FEED_COLUMNS)


def read_feed(spark: SparkSession, root: str, endpoint: str | None = None) -> DataFrame:
    """Archived responses of both landing tables, optionally of one endpoint only.

    The endpoint filter is pushed into both Parquet scans; bodies are returned as stored
    and repeated archive rows stay repeated.
    """
    parts = [landing_feed(spark, root, "location_feed"), landing_feed(spark, root, "network_feed")]
    if endpoint is not None:
        parts = [p.filter(F.col("endpoint") == F.lit(endpoint)) for p in parts]
    return parts[0].unionByName(parts[1])


def landing_glob(root: str, name: str) -> str:
    """Stream source path for table ``name`` under ``root``.

    File streams watch folders; the glob matches the table whether it is stored as one
    Parquet file or as a folder of files.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"
