"""Turning archived feed responses into typed table rows.

All parsers are narrow, shuffle-free projections: ``from_json`` with only the fields a
table needs, ``explode`` for lists, ``try_cast`` for leaves. A body that is null,
truncated or lacks the expected field simply yields no rows; ``quarantine`` reports
such responses separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from transitflow.functions.json import leaf_struct, lenient_array, shape_of, to_bool, to_double, to_int

READING_COLUMNS = [
    "route_tag", "predictable", "heading", "speed_kmhr", "lat", "lon", "id", "direction_tag", "agency_tag",
    "read_time", "key",
]
ROUTE_COLUMNS = ["tag", "title", "latmin", "latmax", "lonmin", "lonmax", "agency_tag"]
DIRECTION_COLUMNS = ["tag", "title", "name", "route_tag", "branch", "agency_tag"]
STOP_COLUMNS = ["tag", "title", "lat", "lon", "route_tag", "direction_tag", "stop_along_direction", "key", "agency_tag"]
SCHEDULE_COLUMNS = [
    "schedule_class", "service_class", "route_tag", "route_title", "direction_name", "block_id", "stop_tag",
    "epoch_time", "ETA", "agency_tag", "key", "last_extracted",
]

# A report this old (seconds) is stale when it comes as a lone object.
STALE_REPORT_S = 1800

_VEHICLE = leaf_struct(
    "id", "routeTag", "dirTag", "predictable", "heading", "speedKmHr", "lat", "lon", "secsSinceReport"
)


def _field_as_text(body: Column, field: str) -> Column:
    """Raw JSON text of one top-level field (null when the body is invalid or lacks it)."""
    # The parser ignores text after a value; inside brackets such a body is no valid list.
    found = F.from_json(F.concat(F.lit("["), body, F.lit("]")), ArrayType(StructType([StructField(field, StringType(), True)])))
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)).getField(field))


def _feed_rows(feed: DataFrame, endpoints: list[str], agency_tag: str) -> DataFrame:
    return feed.filter(F.col("endpoint").isin(endpoints) & (F.col("agency_tag") == F.lit(agency_tag)))


def minute_key(id_col: Column, ts: Column) -> Column:
    """Reading key: vehicle id, '_', and the reading time truncated to the minute."""
    return F.concat(id_col, F.lit("_"), F.date_format(ts, "yyyy-MM-dd HH:mm"))


def vehicle_reports(feed: DataFrame, agency_tag: str, endpoints=("vehicleLocation", "vehicleLocations")) -> DataFrame:
    """Every vehicle object of the location polls, with its payload shape and list position.

    Columns: response_id, fetched_at, endpoint, lone (true when ``vehicle`` was a single
    object rather than a list), pos (0-based position in the list) and the raw leaf
    struct ``v``.
    """
    rows = _feed_rows(feed, list(endpoints), agency_tag)
    raw = rows.select(
        "response_id", "fetched_at", "endpoint", _field_as_text(F.col("body"), "vehicle").alias("raw")
    )
    parsed = raw.select(
        "response_id", "fetched_at", "endpoint",
        (shape_of(F.col("raw")) == F.lit("{")).alias("lone"),
        lenient_array(F.col("raw"), _VEHICLE).alias("vs"),
    )
    return parsed.select("response_id", "fetched_at", "endpoint", "lone", F.posexplode("vs").alias("pos", "v"))


def drop_stale_reports(reports: DataFrame, max_age_s: int = STALE_REPORT_S) -> DataFrame:
    """Drop vehicle objects that came alone (not in a list) and are ``max_age_s`` seconds old or more.

    List entries are never dropped for age. Works on ``vehicle_reports`` output.
    """
    age = to_int(F.col("v").getField("secsSinceReport"))
    return reports.filter(~(F.col("lone") & F.coalesce(age >= F.lit(max_age_s), F.lit(False))))


def readings_from_reports(reports: DataFrame, agency_tag: str, max_age_s: int = STALE_REPORT_S) -> DataFrame:
    """Typed readings from vehicle objects.

    Objects lacking an id or an integer ``secsSinceReport`` are dropped, and so is a lone
    object aged ``max_age_s`` or more (list entries are never age-filtered). The reading
    time is the fetch time minus the report age; the key is the vehicle id and minute.
    Keeps response_id, fetched_at and pos for ordering repeat polls.
    """
    v = F.col("v")
    age = to_int(v.getField("secsSinceReport"))
    typed = drop_stale_reports(reports, max_age_s).select(
        "response_id", "fetched_at", "pos", "lone",
        v.getField("routeTag").alias("route_tag"),
        to_bool(v.getField("predictable")).alias("predictable"),
        to_int(v.getField("heading")).alias("heading"),
        to_int(v.getField("speedKmHr")).alias("speed_kmhr"),
        to_double(v.getField("lat")).alias("lat"),
        to_double(v.getField("lon")).alias("lon"),
        v.getField("id").alias("id"),
        v.getField("dirTag").alias("direction_tag"),
        F.lit(agency_tag).alias("agency_tag"),
        age.alias("age_s"),
    )
    kept = typed.filter(F.col("id").isNotNull() & F.col("age_s").isNotNull())
    timed = kept.withColumn("read_time", F.expr("timestampadd(SECOND, -age_s, fetched_at)"))
    return timed.withColumn("key", minute_key(F.col("id"), F.col("read_time"))).drop("age_s", "lone")


def parse_vehicle_locations(
    feed: DataFrame, agency_tag: str, endpoints=("vehicleLocation", "vehicleLocations")
) -> DataFrame:
    """Readings of the location polls: the eleven reading columns plus response_id and fetched_at.

    One row per kept vehicle object per archived row; a response archived twice yields
    its rows twice.
    """
    readings = readings_from_reports(vehicle_reports(feed, agency_tag, endpoints), agency_tag)
    return readings.select(*READING_COLUMNS, "response_id", "fetched_at")


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` tuple (the last applied wins).

    Written as ``max_by`` over a struct so Spark aggregates partially before the shuffle:
    repeat polls of one key collapse map-side and only one row per key crosses the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    if not payload:
        return df.select(*keys).distinct()
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in payload]), ordering).alias("_w"))
    return agg.select(*keys, *[F.col("_w").getField(c).alias(c) for c in payload]).select(*columns)


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One reading per key: the latest fetch wins, then the larger response_id, then the later list position."""
    return latest_per_key(readings, "key", ["fetched_at", "response_id", "pos"], READING_COLUMNS)


# --- network configuration --------------------------------------------------------------

_ROUTE_LIST_ENTRY = leaf_struct("tag", "title")
_ROUTE_CONFIG = leaf_struct("title", "latMin", "latMax", "lonMin", "lonMax", stop=StringType(), direction=StringType())
_CONFIG_STOP = leaf_struct("tag", "title", "lat", "lon")
_CONFIG_DIRECTION = leaf_struct("tag", "title", "name", "branch", stop=StringType())
_DIRECTION_STOP = leaf_struct("tag")


def parse_route_list(feed: DataFrame, agency_tag: str) -> DataFrame:
    """Route rows of ``routeList`` responses, with null bounding boxes.

    ``route`` may be one object or a list; entries without a tag are dropped. Keeps
    response_id, fetched_at and the entry position.
    """
    rows = _feed_rows(feed, ["routeList"], agency_tag)
    entries = rows.select(
        "response_id", "fetched_at",
        lenient_array(_field_as_text(F.col("body"), "route"), _ROUTE_LIST_ENTRY).alias("es"),
    ).select("response_id", "fetched_at", F.posexplode("es").alias("pos", "e"))
    null_d = F.lit(None).cast("double")
    out = entries.select(
        F.col("e.tag").alias("tag"), F.col("e.title").alias("title"),
        null_d.alias("latmin"), null_d.alias("latmax"), null_d.alias("lonmin"), null_d.alias("lonmax"),
        F.lit(agency_tag).alias("agency_tag"), "response_id", "fetched_at", "pos",
    )
    return out.filter(F.col("tag").isNotNull())


def _route_configs(feed: DataFrame, agency_tag: str) -> DataFrame:
    """``routeConfig`` responses whose ``route`` is an object, parsed narrowly."""
    rows = _feed_rows(feed, ["routeConfig"], agency_tag)
    raw = rows.select(
        "response_id", "fetched_at", F.col("route_tag").alias("req_route"),
        _field_as_text(F.col("body"), "route").alias("raw"),
    )
    return raw.filter(shape_of(F.col("raw")) == F.lit("{")).select(
        "response_id", "fetched_at", "req_route", F.from_json("raw", _ROUTE_CONFIG).alias("r")
    )


def parse_route_bounds(feed: DataFrame, agency_tag: str) -> DataFrame:
    """One route row per ``routeConfig`` response: the request's route tag, title and bounding box."""
    cfg = _route_configs(feed, agency_tag)
    return cfg.select(
        F.col("req_route").alias("tag"),
        F.col("r.title").alias("title"),
        to_double(F.col("r.latMin")).alias("latmin"),
        to_double(F.col("r.latMax")).alias("latmax"),
        to_double(F.col("r.lonMin")).alias("lonmin"),
        to_double(F.col("r.lonMax")).alias("lonmax"),
        F.lit(agency_tag).alias("agency_tag"),
        "response_id", "fetched_at",
    )


def _config_directions(feed: DataFrame, agency_tag: str) -> DataFrame:
    cfg = _route_configs(feed, agency_tag)
    return cfg.select(
        "response_id", "fetched_at", "req_route", "r",
        F.posexplode(lenient_array(F.col("r.direction"), _CONFIG_DIRECTION)).alias("dpos", "d"),
    )


def parse_directions(feed: DataFrame, agency_tag: str) -> DataFrame:
    """Direction rows of ``routeConfig`` responses; absent fields (such as ``branch``) are null."""
    dirs = _config_directions(feed, agency_tag)
    out = dirs.select(
        F.col("d.tag").alias("tag"), F.col("d.title").alias("title"), F.col("d.name").alias("name"),
        F.col("req_route").alias("route_tag"), F.col("d.branch").alias("branch"),
        F.lit(agency_tag).alias("agency_tag"), "response_id", "fetched_at", "dpos",
    )
    return out.filter(F.col("tag").isNotNull())


def parse_stops(feed: DataFrame, agency_tag: str) -> DataFrame:
    """Stop rows of ``routeConfig`` responses: one per stop per direction, numbered from 1.

    The route's stop list gives coordinates (the first entry of a tag counts); each
    direction's stop list gives positions. A placed tag missing from the route's list
    yields nothing but keeps its position. The join is on (response, tag) inside one
    response, done with arrays so nothing is shuffled.
    """
    cfg = _route_configs(feed, agency_tag)
    with_dirs = cfg.select(
        "response_id", "fetched_at", "req_route",
        lenient_array(F.col("r.stop"), _CONFIG_STOP).alias("route_stops"),
        F.explode(lenient_array(F.col("r.direction"), _CONFIG_DIRECTION)).alias("d"),
    ).filter(F.col("d.tag").isNotNull())
    placed = with_dirs.select(
        "response_id", "fetched_at", "req_route", "route_stops",
        F.col("d.tag").alias("direction_tag"),
        F.posexplode(lenient_array(F.col("d.stop"), _DIRECTION_STOP)).alias("spos", "s"),
    ).filter(F.col("s.tag").isNotNull())
    # First entry of the tag in the route's stop list.
    found = placed.withColumn(
        "m", F.get(F.filter(F.col("route_stops"), lambda x: x.getField("tag") == F.col("s.tag")), 0)
    ).filter(F.col("m").isNotNull())
    out = found.select(
        F.col("s.tag").alias("tag"),
        F.col("m.title").alias("title"),
        to_double(F.col("m.lat")).alias("lat"),
        to_double(F.col("m.lon")).alias("lon"),
        F.col("req_route").alias("route_tag"),
        "direction_tag",
        (F.col("spos") + 1).cast("int").alias("stop_along_direction"),
        F.concat(F.col("s.tag"), F.lit("_"), F.col("direction_tag")).alias("key"),
        F.lit(agency_tag).alias("agency_tag"),
        "response_id", "fetched_at",
    )
    return out


def unplaced_configurations(feed: DataFrame, agency_tag: str) -> DataFrame:
    """``routeConfig`` responses with a route object in which no direction places a listed stop."""
    cfg = _route_configs(feed, agency_tag).select("response_id", "fetched_at", "req_route")
    placed = parse_stops(feed, agency_tag).select("response_id").distinct()
    return cfg.join(placed, "response_id", "left_anti")


_SCHEDULE = leaf_struct("scheduleClass", "serviceClass", "title", "direction", tr=StringType())
_BLOCK = leaf_struct("blockID", stop=StringType())
_SCHEDULE_STOP = leaf_struct("tag", "epochTime", "content")


def parse_schedules(feed: DataFrame, agency_tag: str) -> DataFrame:
    """Timetable rows of ``schedule`` responses, one per stop entry of every block of every schedule.

    The key's index counts stop entries from 0 in document order across the whole
    response. The three nested lists (each an object or a list) are flattened with
    higher-order functions into one array per response, so a single ``posexplode``
    numbers the entries without any shuffle or window.
    """
    rows = _feed_rows(feed, ["schedule"], agency_tag)
    scheds = rows.select(
        "response_id", "fetched_at", "route_tag",
        F.coalesce(lenient_array(_field_as_text(F.col("body"), "route"), _SCHEDULE), F.array()).alias("rs"),
    )

    def per_stop(r: Column, b: Column, s: Column) -> Column:
        return F.struct(
            r.getField("scheduleClass").alias("schedule_class"),
            r.getField("serviceClass").alias("service_class"),
            r.getField("title").alias("route_title"),
            r.getField("direction").alias("direction_name"),
            b.getField("blockID").alias("block_id"),
            s.getField("tag").alias("stop_tag"),
            s.getField("epochTime").alias("epoch_time"),
            s.getField("content").alias("ETA"),
        )

    def per_block(r: Column, b: Column) -> Column:
        stops = F.coalesce(lenient_array(b.getField("stop"), _SCHEDULE_STOP), F.array())
        return F.transform(stops, lambda s: per_stop(r, b, s))

    def per_schedule(r: Column) -> Column:
        blocks = F.coalesce(lenient_array(r.getField("tr"), _BLOCK), F.array())
        return F.flatten(F.transform(blocks, lambda b: per_block(r, b)))

    entries = scheds.select(
        "response_id", "fetched_at", "route_tag",
        F.posexplode(F.flatten(F.transform(F.col("rs"), per_schedule))).alias("idx", "e"),
    )
    return entries.select(
        F.col("e.schedule_class").alias("schedule_class"),
        F.col("e.service_class").alias("service_class"),
        "route_tag",
        F.col("e.route_title").alias("route_title"),
        F.col("e.direction_name").alias("direction_name"),
        F.col("e.block_id").alias("block_id"),
        F.col("e.stop_tag").alias("stop_tag"),
        to_int(F.col("e.epoch_time")).alias("epoch_time"),
        F.col("e.ETA").alias("ETA"),
        F.lit(agency_tag).alias("agency_tag"),
        F.concat(
            F.col("route_tag"), F.lit("_"), F.col("e.schedule_class"), F.lit("_"), F.format_string("%08d", F.col("idx"))
        ).alias("key"),
        F.col("fetched_at").alias("last_extracted"),
        "response_id",
    )


# --- unusable responses -------------------------------------------------------------------

# Field whose absence makes a response of each endpoint empty.
REQUIRED_FIELD = {
    "vehicleLocation": "vehicle",
    "routeList": "route",
    "routeConfig": "route",
    "schedule": "route",
    "agencyList": "agency",
}


def quarantine(feed: DataFrame) -> DataFrame:
    """Responses that cannot be used, with a reason: 'unreadable', 'error' or 'empty'.

    'unreadable': null body or not a valid JSON object; 'error': a top-level ``Error``
    field; 'empty': the endpoint's payload field is absent. Every archived row is
    examined, so a response archived twice appears twice.
    """
    # Bracketed, so that text after the object makes the body invalid.
    v = F.expr("try_variant_get(try_parse_json(concat('[', body, ']')), '$[0]', 'variant')")
    several = F.expr("try_variant_get(try_parse_json(concat('[', body, ']')), '$[1]', 'variant')").isNotNull()
    v = F.when(~several, v)
    checked = feed.select("response_id", "endpoint", "fetched_at", "body", v.alias("v"))
    is_object = F.startswith(F.expr("schema_of_variant(v)"), F.lit("OBJECT"))

    def has(field: str) -> Column:
        return F.expr(f"variant_get(v, '$.{field}') IS NOT NULL")

    required = F.lit(None).cast("string")
    for endpoint, field in REQUIRED_FIELD.items():
        required = F.when(F.col("endpoint") == endpoint, F.lit(field)).otherwise(required)
    empty = F.lit(False)
    for field in sorted(set(REQUIRED_FIELD.values())):
        empty = empty | ((F.col("_req") == field) & ~has(field))
    reason = (
        F.when(F.col("body").isNull() | F.col("v").isNull() | ~F.coalesce(is_object, F.lit(False)), F.lit("unreadable"))
        .when(has("Error"), F.lit("error"))
        .when(empty, F.lit("empty"))
    )
    out = checked.withColumn("_req", required).select(
        "response_id", "endpoint", "fetched_at", reason.alias("reason")
    )
    return out.filter(F.col("reason").isNotNull())
