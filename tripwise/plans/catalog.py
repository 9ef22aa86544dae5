"""The standard reports, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding one Parquet table per name (``trip_feed``,
``trip_csv``, ``dock_events``, ``route_requests``, ``docks``). Reports over trips use
the current version of each trip (see ``sources.feed.current_trips``). Unless a report
says otherwise its period is June 2025, both bounds included; its station is ``519``
and its rider ``9000017``. Jobs that write files write them below the session's
checkpoint folder, in a fresh folder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.periods import month_period, ntz_lit, period
from tripwise.functions.route_keys import plain_route_key, route_key, split_route_key_part
from tripwise.functions.time_keys import canonical_time_key, legacy_time_key
from tripwise.operators import (
    approx,
    counts,
    graph,
    journeys,
    names,
    occupancy,
    pairing,
    quality,
    ranking,
    service_days,
)
from tripwise.operators.filters import for_user, from_station, in_period, to_station
from tripwise.operators.requests import match_requests
from tripwise.plans import jobs
from tripwise.schemas import STORED_TRIP_COLUMNS, TRIP_FEED_COLUMNS, TRIP_LIST_COLUMNS
from tripwise.session import new_work_dir
from tripwise.sources import reports, store
from tripwise.sources.feed import VERSION_COLUMNS, load_current_trips, read_trip_feed
from tripwise.sources.requests import check_requests, parse_requests, read_requests, valid_requests
from tripwise.sources.trip_lines import (
    VALID_TRIP_COLUMNS,
    checked_lines,
    ingest_stats,
    read_trip_lines,
    scan_fields,
    typed_fields,
)
from tripwise.sources.trip_lines import ingest_stats_per_file as per_file_stats

JUNE = period("2025-06-01 00:00:00", "2025-06-30 23:59:59")
JULY = month_period(2025, 7)
YEAR = period("2025-01-01 00:00:00", "2025-12-31 23:59:59")
LOAD_WINDOW = period("2025-06-10 00:00:00", "2025-06-12 23:59:59")
STATION = "519"
RIDER = "9000017"
REQUEST_ID = 1310
LEGACY_BOUNDS = (20250901000000, 20251031235959)
BACKFILL_CUTOFF = dt.datetime(2025, 7, 1)
TOP_K = 10

ROUTE = ["start_station_id", "end_station_id"]
NAMED_TRIP = ["start_time", "start_station_id", "start_station_name", "end_station_id",
              "end_station_name"]


def table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _current(spark: SparkSession, tables_dir: str, columns: list[str] | None = None
             ) -> DataFrame:
    return load_current_trips(spark, table(tables_dir, "trip_feed"), columns)


def _route_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current(spark, tables_dir, ["start_time", *ROUTE])


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checked_lines(read_trip_lines(spark, table(tables_dir, "trip_csv")))


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = _checked(spark, tables_dir)
    return checked.where(F.col("reject_reason").isNull()).select(*VALID_TRIP_COLUMNS)


# --- per-station and per-route counts -------------------------------------------------

def arrivals_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per end station strictly inside June (open bounds), from any origin."""
    trips = _current(spark, tables_dir, ["start_time", "end_station_id"])
    return counts.arrivals_by_station(trips, JUNE, inclusive=False)


def departures_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = _current(spark, tables_dir, ["start_time", "start_station_id"])
    return counts.departures_by_station(trips, JUNE)


def destinations_from_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.destinations_from(_route_trips(spark, tables_dir), STATION, JUNE)


def origins_to_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.origins_to(_route_trips(spark, tables_dir), STATION, JUNE)


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.route_counts(_route_trips(spark, tables_dir), JUNE)


def user_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = _current(spark, tables_dir, ["start_time", "user_id", *ROUTE])
    return counts.user_route_counts(trips, JUNE)


def one_user_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = _current(spark, tables_dir, ["start_time", "user_id", *ROUTE])
    return counts.user_route_counts(trips, YEAR, user_id=RIDER)


def round_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.round_trip_counts(_route_trips(spark, tables_dir), JUNE)


def monthly_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.monthly_route_counts(_route_trips(spark, tables_dir))


def daily_station_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = _current(spark, tables_dir, ["start_time", "stop_time", *ROUTE])
    return counts.daily_station_activity(trips)


def station_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.station_net_flow(_route_trips(spark, tables_dir), JUNE)


# --- names and the station graph ------------------------------------------------------

def station_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.station_directory(_current(spark, tables_dir, NAMED_TRIP))


def station_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.station_name_conflicts(_current(spark, tables_dir, NAMED_TRIP))


def named_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """June route counts with both names from the directory of all current trips."""
    trips = _current(spark, tables_dir, NAMED_TRIP)
    named = names.with_station_names(counts.route_counts(trips, JUNE),
                                     names.station_directory(trips))
    return named.select(*ROUTE, "name_start", "name_end", "trips")


def unknown_station_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = _current(spark, tables_dir, ROUTE)
    docks = spark.read.parquet(table(tables_dir, "docks"))
    return names.unknown_station_trips(trips, docks)


def station_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.station_adjacency(_current(spark, tables_dir, ROUTE))


def station_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations reachable from 519 over the routes used in June, with least hops."""
    edges = graph.route_edges(in_period(_route_trips(spark, tables_dir), JUNE))
    return graph.reachable_from(spark, edges, STATION)


# --- trip lists -----------------------------------------------------------------------

def _trip_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current(spark, tables_dir, TRIP_LIST_COLUMNS)


def trips_in_period_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_period(_trip_list(spark, tables_dir), JUNE).select(*TRIP_LIST_COLUMNS)


def trips_in_period_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_period(_trip_list(spark, tables_dir), JUNE, inclusive=False) \
        .select(*TRIP_LIST_COLUMNS)


def trips_from_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return from_station(in_period(_trip_list(spark, tables_dir), JUNE), STATION) \
        .select(*TRIP_LIST_COLUMNS)


def trips_to_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_station(in_period(_trip_list(spark, tables_dir), JUNE), STATION) \
        .select(*TRIP_LIST_COLUMNS)


def trips_of_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return for_user(in_period(_trip_list(spark, tables_dir), JUNE), RIDER) \
        .select(*TRIP_LIST_COLUMNS)


# --- route keys -----------------------------------------------------------------------

def _routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = _current(spark, tables_dir, ROUTE)
    return trips.where(F.col("start_station_id").isNotNull()
                       & F.col("end_station_id").isNotNull()).select(*ROUTE).distinct()


def route_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    routes = _routes(spark, tables_dir)
    return routes.withColumn("route_key", route_key(F.col("start_station_id"),
                                                    F.col("end_station_id")))


def route_key_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = route_keys(spark, tables_dir).where(F.col("route_key").isNotNull()) \
        .select("route_key").distinct()
    return keys.select("route_key",
                       split_route_key_part(F.col("route_key"), 0).alias("start_station_id"),
                       split_route_key_part(F.col("route_key"), 1).alias("end_station_id"))


def route_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes whose unpadded concatenated key is shared with another route."""
    routes = _routes(spark, tables_dir).withColumn(
        "plain_key", plain_route_key(F.col("start_station_id"), F.col("end_station_id")))
    sharing = routes.groupBy("plain_key").agg(F.count(F.lit(1)).alias("routes_sharing")) \
        .where(F.col("routes_sharing") >= 2)
    return routes.join(sharing, "plain_key").select(*ROUTE, "plain_key", "routes_sharing")


# --- requests -------------------------------------------------------------------------

def parsed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_requests(read_requests(spark, table(tables_dir, "route_requests")))


def request_line_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_requests(read_requests(spark, table(tables_dir, "route_requests")))


def request_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = valid_requests(read_requests(spark, table(tables_dir, "route_requests")))
    trips = _current(spark, tables_dir, ["start_time", *ROUTE])
    return match_requests(trips, reqs)


def multi_request_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = _route_trips(spark, tables_dir)
    return jobs.multi_request_job(spark, table(tables_dir, "route_requests"), trips,
                                  new_work_dir(spark, "rejected-requests"))


# --- trip CSV lines -------------------------------------------------------------------

def raw_trip_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_trip_lines(spark, table(tables_dir, "trip_csv"))
    return scan_fields(lines).select("file_name", "line_no", "fields", "n_fields")


def typed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_fields(read_trip_lines(spark, table(tables_dir, "trip_csv")))


def valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid(spark, tables_dir)


def rejected_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _checked(spark, tables_dir).where(F.col("reject_reason").isNotNull()) \
        .select("file_name", "line_no", "line", "reject_reason")


def ingest_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_stats(_checked(spark, tables_dir))


def ingest_stats_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_file_stats(_checked(spark, tables_dir))


def time_keys_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid(spark, tables_dir).select(
        "file_name", "line_no", "start_time",
        canonical_time_key(F.col("start_time")).alias("time_key"))


def time_keys_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid(spark, tables_dir).select(
        "file_name", "line_no", "start_time",
        legacy_time_key(F.col("start_time")).alias("legacy_key"))


def legacy_key_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    lo, hi = LEGACY_BOUNDS
    keyed = _valid(spark, tables_dir).select(
        "file_name", "line_no", "start_time",
        canonical_time_key(F.col("start_time")).alias("time_key"),
        legacy_time_key(F.col("start_time")).alias("legacy_key"))
    flagged = keyed.withColumn("in_canonical", F.col("time_key").between(lo, hi)) \
        .withColumn("in_legacy", F.col("legacy_key").between(lo, hi))
    return flagged.where(F.col("in_canonical") != F.col("in_legacy"))


# --- the report jobs ------------------------------------------------------------------

def arrivals_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.arrivals_report_job(spark, table(tables_dir, "route_requests"), REQUEST_ID,
                                    table(tables_dir, "trip_csv"),
                                    new_work_dir(spark, "arrivals-report"))


def destinations_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.destinations_report_job(spark, table(tables_dir, "route_requests"), REQUEST_ID,
                                        table(tables_dir, "trip_csv"),
                                        new_work_dir(spark, "destinations-report"))


def origins_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.origins_report_job(spark, table(tables_dir, "route_requests"), REQUEST_ID,
                                   table(tables_dir, "trip_csv"),
                                   new_work_dir(spark, "origins-report"))


def user_routes_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = _current(spark, tables_dir, ["user_id", *NAMED_TRIP])
    work = new_work_dir(spark, "user-report")
    return jobs.user_routes_report_job(spark, trips, f"{work}/store", RIDER, JUNE,
                                       f"{work}/chart")


def top_routes_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.top_routes_report_job(spark, _route_trips(spark, tables_dir), JUNE,
                                      new_work_dir(spark, "saved-top"), TOP_K)


def trip_store_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "trip-store")
    return jobs.trip_store_load_job(spark, table(tables_dir, "trip_csv"), f"{work}/trips",
                                    f"{work}/quarantine", f"{work}/stats")


def trip_store_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the feed as two delivery batches (before and after July) to a trip store."""
    feed = read_trip_feed(spark, table(tables_dir, "trip_feed"))
    work = new_work_dir(spark, "upsert")
    early = F.col("recorded_at") < ntz_lit(BACKFILL_CUTOFF)
    for i, batch in enumerate([feed.where(early), feed.where(~early)]):
        store.upsert_trips(spark, f"{work}/store", batch, f"{work}/staging-{i}")
    return spark.read.parquet(f"{work}/store").select(*TRIP_FEED_COLUMNS)


def load_trips_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = _trip_list(spark, tables_dir)
    path = f"{new_work_dir(spark, 'trips-by-date')}/trips"
    store.save_trips(trips, path)
    return store.load_trips(spark, path, LOAD_WINDOW).select(
        "trip_id", "trip_date", "start_time", "start_station_id", "end_station_id", "user_id")


def chart_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = counts.route_counts(_route_trips(spark, tables_dir), JUNE)
    chart = reports.chart_data(hist, "start_station_id", ["end_station_id", "trips"])
    path = f"{new_work_dir(spark, 'station-charts')}/chart"
    reports.export_chart_data(chart, path)
    return reports.read_chart_data(spark, path, chart.schema)


def user_chart_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = _current(spark, tables_dir, ["start_time", "user_id", *ROUTE])
    chart = reports.chart_data(counts.user_route_counts(trips, JUNE), "user_id",
                               ["start_station_id", "end_station_id", "trips"])
    path = f"{new_work_dir(spark, 'rider-charts')}/chart"
    reports.export_chart_data(chart, path)
    return reports.read_chart_data(spark, path, chart.schema)


def count_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'count-report')}/lines"
    reports.write_count_report(arrivals_by_station(spark, tables_dir), "end_station_id", path)
    return reports.read_count_report(spark, path)


def count_report_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'count-report')}/compact"
    reports.write_count_report(departures_by_station(spark, tables_dir), "start_station_id",
                               path, sep=":")
    return reports.read_count_report(spark, path)


# --- rankings -------------------------------------------------------------------------

def top_routes_per_start_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_routes_per_station(route_counts(spark, tables_dir), "start", TOP_K)


def top_routes_per_end_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_routes_per_station(route_counts(spark, tables_dir), "end", TOP_K)


def top_destinations_from_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_stations(destinations_from_station(spark, tables_dir),
                                "end_station_id", TOP_K)


def top_origins_to_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_stations(origins_to_station(spark, tables_dir),
                                "start_station_id", TOP_K)


def top_routes_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_routes_in(_route_trips(spark, tables_dir), YEAR, TOP_K)


def top_routes_from_saved_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save June's per-station lists of both sides, then rank the saved rows."""
    hist = route_counts(spark, tables_dir)
    root = new_work_dir(spark, "saved-top")
    for side in ("start", "end"):
        jobs.save_station_lists(hist, root, JUNE, side, TOP_K)
    return ranking.top_routes_from_saved(reports.load_saved_top_routes(spark, root, JUNE), TOP_K)


def saved_top_routes_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four saves: June start, July start, June end, June start again."""
    trips = _route_trips(spark, tables_dir)
    root = new_work_dir(spark, "saved-top")
    for when, side in [(JUNE, "start"), (JULY, "start"), (JUNE, "end"), (JUNE, "start")]:
        jobs.save_station_lists(counts.route_counts(trips, when), root, when, side, TOP_K)
    return reports.load_saved_top_routes(spark, root)


def stations_missing_saved_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End stations with June trips but no saved list (lists are saved for docks only)."""
    hist = route_counts(spark, tables_dir)
    docks = spark.read.parquet(table(tables_dir, "docks")).select(
        F.col("station_id").alias("end_station_id"))
    root = new_work_dir(spark, "saved-top")
    listed = hist.join(docks, "end_station_id", "left_semi")
    jobs.save_station_lists(listed, root, JUNE, "end", TOP_K)
    return jobs.missing_saved_lists(spark, hist, root, JUNE, "end", TOP_K)


def user_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = ranking.top_per_group(user_route_counts(spark, tables_dir), ["user_id"],
                                ranking.route_order(), 3)
    return top.select("user_id", "rank", *ROUTE, "trips")


def monthly_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = counts.monthly_route_counts(in_period(_route_trips(spark, tables_dir), YEAR))
    top = ranking.top_per_group(monthly, ["month"], ranking.route_order(), TOP_K)
    return top.select("month", "rank", *ROUTE, "trips")


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_routes(in_period(_route_trips(spark, tables_dir), YEAR), TOP_K)


def approx_distinct_routes_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = _current(spark, tables_dir, ["start_time", "user_id", *ROUTE])
    return approx.approx_distinct_routes_per_user(in_period(trips, YEAR))


# --- feed quality ---------------------------------------------------------------------

def duplicate_trip_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_deliveries(read_trip_feed(spark, table(tables_dir, "trip_feed")))


def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_trip_feed(spark, table(tables_dir, "trip_feed"))
    return quality.late_arrivals_by_day(feed)


def late_partition_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save daily route counts from deliveries before July, then apply the rest."""
    from tripwise.plans.backfill import backfill_daily_route_counts, save_daily_route_counts

    feed = read_trip_feed(spark, table(tables_dir, "trip_feed")).select("trip_id", *VERSION_COLUMNS)
    path = f"{new_work_dir(spark, 'daily-routes')}/counts"
    early = feed.where(F.col("recorded_at") < ntz_lit(BACKFILL_CUTOFF))
    save_daily_route_counts(early, path)
    backfill_daily_route_counts(spark, feed, path, BACKFILL_CUTOFF)
    return spark.read.parquet(path).select("trip_date", *ROUTE, "trips")


# --- dock events ----------------------------------------------------------------------

def paired_dock_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = pairing.distinct_events(spark.read.parquet(table(tables_dir, "dock_events")))
    return pairing.pair_dock_events(events)



# --- streams over the tables' own files -----------------------------------------------

def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    work = new_work_dir(spark, purpose)
    return work, f"{work}/checkpoint"


def trip_capture_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture trip_csv as a stream into a trip table; a second run resumes and adds
    nothing."""
    from tripwise.streaming.capture import capture_trip_lines, read_captured_trips
    from tripwise.streaming.sources import table_source

    work, ckpt = _stream_dirs(spark, "trip-capture")
    for _ in range(2):
        capture_trip_lines(spark, table_source(tables_dir, "trip_csv"), f"{work}/trips", f"{work}/quarantine", ckpt)
    return read_captured_trips(spark, f"{work}/trips")


def streaming_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tripwise.streaming.counts import read_latest_snapshot, stream_route_counts
    from tripwise.streaming.sources import table_source

    work, ckpt = _stream_dirs(spark, "route-counts-stream")
    stream_route_counts(spark, table_source(tables_dir, "trip_csv"), f"{work}/counts", ckpt)
    return read_latest_snapshot(spark, f"{work}/counts")


def streaming_ingest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tripwise.streaming.counts import read_ingest_stats, stream_ingest_stats
    from tripwise.streaming.sources import table_source

    work, ckpt = _stream_dirs(spark, "ingest-stats-stream")
    stream_ingest_stats(spark, table_source(tables_dir, "trip_csv"), f"{work}/stats", ckpt)
    return read_ingest_stats(spark, f"{work}/stats")


def streaming_returns_by_station_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tripwise.streaming.counts import read_latest_snapshot, stream_returns_by_station_day
    from tripwise.streaming.sources import table_source

    work, ckpt = _stream_dirs(spark, "returns-stream")
    stream_returns_by_station_day(spark, table_source(tables_dir, "dock_events"), f"{work}/returns", ckpt)
    return read_latest_snapshot(spark, f"{work}/returns")


def dock_pairing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair dock_events as a stream, then close it once the table is consumed."""
    from tripwise.streaming.pairing import close_dock_pairs, read_dock_pairs, stream_dock_pairs
    from tripwise.streaming.sources import table_source

    work, ckpt = _stream_dirs(spark, "dock-pairing-stream")
    stream_dock_pairs(spark, table_source(tables_dir, "dock_events"), f"{work}/trips", f"{work}/state", ckpt)
    close_dock_pairs(spark, f"{work}/trips", f"{work}/state")
    return read_dock_pairs(spark, f"{work}/trips")


# --- demand and travel times ----------------------------------------------------------

def hourly_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures per station, weekday (1 is Monday) and hour, for rebalancing plans."""
    trips = in_period(_current(spark, tables_dir, ["start_time", "start_station_id"]), YEAR)
    hours = trips.groupBy(F.col("start_station_id").alias("station_id"),
                          (F.weekday("start_time") + 1).alias("weekday"),
                          F.hour("start_time").alias("hour")).agg(F.count("*").alias("departures"))
    first, last = YEAR.start.date().toordinal(), YEAR.end.date().toordinal()
    days = [dt.date.fromordinal(n).isoweekday() for n in range(first, last + 1)]
    days_of = F.array(*[F.lit(days.count(w)) for w in range(1, 8)])
    return hours.withColumn("mean_departures", F.col("departures") / F.get(days_of, F.col("weekday") - 1))


def district_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per start and end district: the city-level view of the route graph."""
    trips = _current(spark, tables_dir, ROUTE).where(F.col("end_station_id").isNotNull())
    routes = trips.groupBy(*ROUTE).agg(F.count("*").alias("trips"))
    docks = spark.read.parquet(table(tables_dir, "docks"))
    for side in ("start", "end"):
        district = docks.select(F.col("station_id").alias(f"{side}_station_id"),
                                F.col("district").alias(f"{side}_district"))
        routes = routes.join(district, f"{side}_station_id", "left")
    return routes.groupBy("start_district", "end_district").agg(F.sum("trips").alias("trips"))


def trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile trip duration per route, within 1% of the ranks."""
    trips = _current(spark, tables_dir, ["start_time", "stop_time", *ROUTE]).where(
        F.col("end_station_id").isNotNull() & F.col("stop_time").isNotNull())
    seconds = F.timestamp_diff("SECOND", F.col("start_time"), F.col("stop_time"))
    of_routes = trips.groupBy(*ROUTE).agg(
        F.count("*").alias("trips"), F.percentile_approx(seconds, [0.5, 0.9], 1000).alias("s"))
    return of_routes.select(*ROUTE, "trips", F.col("s")[0].alias("median_s"), F.col("s")[1].alias("p90_s"))


# --- docks, riders and the long run ----------------------------------------------------

def station_capacity_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles docked against capacity, per dock and hour of 2025 with a vehicle docked."""
    events = spark.read.parquet(table(tables_dir, "dock_events"))
    docks = spark.read.parquet(table(tables_dir, "docks"))
    return occupancy.capacity_pressure(events, docks, YEAR)


def long_run_vehicle_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the vehicles that each station would hold if all routes kept being ridden as now."""
    return graph.long_run_shares(_current(spark, tables_dir, ROUTE))


def rider_journey_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last stations of journeys, in which riders may change vehicles."""
    return journeys.journey_routes(_current(spark, tables_dir, ["user_id", *journeys.TRIP]))


def trips_outside_service_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ends on days when their dock was out of service."""
    trips = _current(spark, tables_dir, ["start_time", "stop_time", *ROUTE])
    return service_days.visits_outside_service(trips, spark.read.parquet(table(tables_dir, "dock_periods")))


def station_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures expected at each station on each day of December, from the trips before it."""
    from tripwise.plans.forecast import demand_forecast_job

    work = new_work_dir(spark, "demand-forecast")
    trips = _current(spark, tables_dir, ["start_time", "start_station_id"])
    return demand_forecast_job(trips, month_period(2025, 12), f"{work}/model", f"{work}/errors")


def rider_erasure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the trip store, then erase the rider from it and from its quarantine."""
    from tripwise.plans.erasure import erase_rider

    work = new_work_dir(spark, "erased-store")
    jobs.trip_store_load_job(spark, table(tables_dir, "trip_csv"), f"{work}/trips", f"{work}/quarantine", f"{work}/stats")
    erase_rider(spark, f"{work}/trips", f"{work}/quarantine", RIDER)
    return spark.read.parquet(f"{work}/trips").select(*STORED_TRIP_COLUMNS)


def overdue_vehicles_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch dock_events as a stream for vehicles not seen again within a day of their pick-up."""
    from tripwise.streaming.overdue import read_alerts, watch_overdue_vehicles
    from tripwise.streaming.sources import table_source

    work, ckpt = _stream_dirs(spark, "overdue-vehicles")
    watch_overdue_vehicles(spark, table_source(tables_dir, "dock_events"), f"{work}/alerts", f"{work}/state", ckpt)
    return read_alerts(spark, f"{work}/alerts")
