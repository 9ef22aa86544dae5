"""Very long CSV fields, streams over tables of many part files, and repeated saves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripwise.functions.csv_fields import csv_fields
from tripwise.plans import catalog


def test_fields_of_any_length(spark):
    # Made-up fields, longer than any real station name.
    long, doubled = "x, " * 17_000 + "y", '""' * 20_000
    lines = spark.createDataFrame([(f'"1","{long}",2',), (f'"{doubled}",3',)], "line string")
    got = [r[0] for r in lines.select(csv_fields(F.col("line"))).collect()]
    assert got == [["1", long, "2"], ['"' * 20_000, "3"]]


@pytest.mark.parametrize("name", ["trip_capture_stream", "streaming_route_counts", "streaming_ingest_stats",
                                  "streaming_returns_by_station_day", "dock_pairing_stream"])
def test_streams_read_tables_of_part_files(spark, tables_tiny, workdir, name):
    for table in ("trip_csv", "dock_events"):
        spark.read.parquet(f"{tables_tiny}/{table}.parquet").repartition(4).write.parquet(f"{workdir}/{table}.parquet")
    stream = getattr(catalog, name)
    parted, single = stream(spark, workdir), stream(spark, tables_tiny)
    assert sorted(map(str, parted.collect())) == sorted(map(str, single.collect())) != []
