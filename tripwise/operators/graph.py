"""The route graph: stations as vertices, used routes as directed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators.filters import finished
from tripwise.session import checkpoint_root

MOVES_A_ROUND = 8
STATIONS_TO_BROADCAST = 1_000_000


def route_edges(trips: DataFrame) -> DataFrame:
    """Distinct directed edges (``start_station_id``, ``end_station_id``)."""
    return finished(trips).select("start_station_id", "end_station_id").distinct()


def station_adjacency(trips: DataFrame) -> DataFrame:
    """Per start station, its distinct end stations sorted as strings.

    Routes are made distinct first, so the list is collected from at most one row per
    end station however many trips a station has.
    """
    return route_edges(trips).groupBy("start_station_id").agg(
        F.array_sort(F.collect_list("end_station_id")).alias("end_stations")) \
        .withColumn("n_ends", F.size("end_stations").cast("int"))


def reachable_from(spark: SparkSession, edges: DataFrame, source: str,
                   max_hops: int | None = None) -> DataFrame:
    """Breadth-first search: ``station_id, hops`` for every station reachable from
    ``source`` (itself at 0 hops).

    Each round joins the frontier to the edges and removes visited stations. The edge
    table is bounded by the number of routes and is checkpointed once; the visited set
    is checkpointed every round, which keeps the lineage short and lets a lost
    executor's work be read back instead of recomputed.
    """
    checkpoint_root(spark)
    edges = edges.select(F.col("start_station_id").alias("src"),
                         F.col("end_station_id").alias("station_id")).distinct().checkpoint()
    visited = spark.createDataFrame([(source, 0)], "station_id string, hops int").checkpoint()
    frontier = visited
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        reached = frontier.select(F.col("station_id").alias("src")) \
            .join(edges, "src").select("station_id").distinct()
        new = reached.join(visited, "station_id", "left_anti") \
            .withColumn("hops", F.lit(hops).cast("int")).checkpoint()
        if new.isEmpty():
            break
        visited = visited.unionByName(new).checkpoint()
        frontier = new
    return visited


def long_run_shares(trips: DataFrame, damping: float = 0.85, accuracy: float = 5e-4) -> DataFrame:
    """Where vehicles gather if riders keep riding the same routes: ``station_id, share``.

    With probability ``damping`` a vehicle leaves its station by the routes used from there,
    in proportion to their trips, and otherwise it turns up at any station alike; so it does
    from a station where no trip starts. Shares are positive and sum to 1.

    Shares are worked out up to a common factor: the weight of a station is 1 plus ``damping``
    times what its visitors bring along the routes, and vehicles from dead ends, which go
    everywhere alike, only change the factor. A round moves all weights along the routes a few
    times and then sets the factor right. As every move brings weights nearer to the solution by
    ``damping`` at least, the last change bounds what is still missing; rounds end when that is
    under ``accuracy`` of the smallest possible weight.
    """
    routes = finished(trips).groupBy("start_station_id", "end_station_id").agg(F.count("*").alias("trips"))
    starts = routes.groupBy("start_station_id").agg(F.sum("trips").alias("departures"))
    moves = routes.join(starts, "start_station_id").select(
        F.col("start_station_id").alias("station_id"), F.col("end_station_id").alias("next"),
        (F.col("trips") / F.col("departures")).alias("chance")).checkpoint()
    stations = moves.select("station_id", F.lit(True).alias("leaves")).union(
        moves.select("next", F.lit(False))).groupBy("station_id").agg(F.max("leaves").alias("leaves")).checkpoint()
    n, change = stations.count(), accuracy
    carried = F.broadcast if n <= STATIONS_TO_BROADCAST else (lambda df: df)

    def move(weights: DataFrame) -> DataFrame:
        brought = moves.join(carried(weights.select("station_id", "weight")), "station_id").select(
            F.col("next").alias("station_id"), F.lit(False).alias("leaves"), (F.col("weight") * F.col("chance")).alias("brought"))
        return brought.union(stations.select("station_id", "leaves", F.lit(0.0))).groupBy("station_id").agg(
            F.max("leaves").alias("leaves"), (1 + damping * F.sum("brought")).alias("weight"))

    shares, weights = stations.select("station_id", F.lit(0.0).alias("share")), stations.withColumn(
        "weight", F.lit(1 / (1 - damping)))
    while n and change * damping / (1 - damping) >= accuracy:
        for _ in range(MOVES_A_ROUND - 1):
            weights = move(weights)
        before = weights.checkpoint()
        after = move(before).checkpoint()
        change, total, leaving = after.join(before.select("station_id", F.col("weight").alias("before")), "station_id").agg(
            F.sum(F.abs(F.col("weight") - F.col("before"))), F.sum("weight"),
            F.sum(F.when(F.col("leaves"), F.col("weight")).otherwise(0.0))).first()
        weights = after.withColumn("weight", F.col("weight") * (n / (total - damping * leaving)))
        shares = after.select("station_id", (F.col("weight") / total).alias("share"))
    return shares
