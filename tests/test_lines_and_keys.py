"""Trip CSV lines, request lines, time keys and route keys on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tripwise.functions.time_keys import canonical_time_key, key_to_timestamp, legacy_time_key
from tripwise.sources.requests import check_requests, parse_requests
from tripwise.sources.trip_lines import checked_lines, ingest_stats, scan_fields, typed_fields

# Made-up export lines covering the ways a line can go wrong.
LINES = [
    '"duration","start time","c2","start id","start name","c5","c6","end id","end name","user"',
    '"600","9/1/2016 00:00:00","","1","Elm St","","","12","Pier","u1"',
    '"300","9/21/2016 09:35:38",""," 11 ","Oak Ave","","","2","Market, North","u1"\r',
    '510,9/21/2016 9:35:38,,1,Elm St,,,2,"Say ""hi""",',
    '',
    ' \t ',
    '"n/a","9/2/2016 10:00:00","","1","Elm St","","","12","Pier","u1"',
    '"100","2/30/2016 10:00:00","","1","Elm St","","","12","Pier","u1"',
    '"100","2016-09-02T10:00:00","","1","Elm St","","","12","Pier","u1"',
    '"100","9/2/2016 10:00:00"',
    '"12.5","9/2/2016 10:00:60","","1","a","","","2","b"',
    '"7","9/2/2016 10:00:00","","","a","","","2","b"',
]


def lines_df(spark):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_fields_are_unquoted_and_trimmed(spark):
    got = {r.line_no: r for r in scan_fields(lines_df(spark)).collect()}
    assert got[3].fields[3] == "11" and got[3].fields[8] == "Market, North"
    assert got[3].fields[-1] == "u1"
    assert got[4].fields[8] == 'Say "hi"' and got[4].fields[9] == ""
    assert got[4].n_fields == 10
    assert got[5].fields == [] and got[6].fields == []
    assert got[10].n_fields == 2


def test_reject_reasons_first_match(spark):
    got = {r.line_no: r.reject_reason for r in checked_lines(lines_df(spark)).collect()}
    assert got == {1: "non_numeric", 2: None, 3: None, 4: None, 5: "blank", 6: "blank",
                   7: "non_numeric", 8: "bad_time", 9: "bad_time", 10: "missing_station",
                   11: "bad_time", 12: "missing_station"}


def test_valid_rows_are_typed(spark):
    rows = {r.line_no: r for r in checked_lines(lines_df(spark)).collect()}
    assert rows[4].start_time == dt.datetime(2016, 9, 21, 9, 35, 38)
    assert rows[4].user_id is None and rows[4].board_id is None
    assert rows[3].start_station_id == "11"


def test_typed_fields_keep_every_line(spark):
    rows = {r.line_no: r for r in typed_fields(lines_df(spark)).collect()}
    assert len(rows) == len(LINES)
    assert rows[2].duration_s == 600 and rows[11].duration_s is None
    assert rows[5].start_time is None and rows[5].start_station_id is None


def test_stats_sum_to_lines(spark):
    stats = {r.outcome: r.lines for r in ingest_stats(checked_lines(lines_df(spark))).collect()}
    assert stats == {"valid": 3, "blank": 2, "non_numeric": 2, "bad_time": 3,
                     "missing_station": 2}


def test_time_keys(spark):
    stamps = [dt.datetime(2025, 9, 1, 0, 0, 0), dt.datetime(2025, 10, 1, 0, 0, 0),
              dt.datetime(2025, 12, 31, 23, 59, 59), dt.datetime(2025, 1, 11, 8, 0, 0),
              dt.datetime(2025, 11, 1, 8, 0, 0), dt.datetime(2025, 9, 1, 8, 5, 3)]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp_ntz")
    got = df.select(canonical_time_key(F.col("t")).alias("c"),
                    legacy_time_key(F.col("t")).alias("l")).collect()
    assert [r.c for r in got] == [20250901000000, 20251001000000, 20251231235959,
                                  20250111080000, 20251101080000, 20250901080503]
    assert [r.l for r in got] == [2025091000000, 20250101000000, 202501231235959,
                                  20250111080000, 20250111080000, 2025091080503]


def test_key_to_timestamp_rejects_impossible_keys(spark):
    df = spark.createDataFrame([(20250601000000,), (20250230000000,), (20250601000060,),
                                (2025060100000,)], "k bigint")
    got = [r.t for r in df.select(key_to_timestamp(F.col("k")).alias("t")).collect()]
    assert got == [dt.datetime(2025, 6, 1), None, None, None]


def test_request_lines(spark):
    # Made-up request lines: quoted, padded, extra values, blank, header, ISO, reversed.
    rows = [(1, '"519","20250601000000","20250630235959"'),
            (2, ' 274 , 20250226000000 ,20250304235959 '),
            (3, '2561,20250330000000,20250428235959,start,adhoc'),
            (4, ''), (5, '   '), (6, 'station id,start,end'), (7, '3837,2025-06-01,2025-06-30'),
            (8, '3433,20250701000000'), (9, '4580,20250901000000,20250801000000'),
            (10, '1,20250230000000,20250301000000')]
    df = spark.createDataFrame(rows, "request_id bigint, line string")
    parsed = {r.request_id: r for r in parse_requests(df).collect()}
    assert parsed[1].station_id == "519" and parsed[1].time_end == 20250630235959
    assert parsed[2].station_id == "274" and parsed[2].time_start == 20250226000000
    assert parsed[3].extras == {"3": "start", "4": "adhoc"}
    assert parsed[4].station_id is None and parsed[4].extras == {}
    assert parsed[7].time_start is None
    checks = {r.request_id: r.outcome for r in check_requests(df).collect()}
    assert checks == {1: "valid", 2: "valid", 3: "valid", 4: "blank", 5: "blank",
                      6: "bad_bound", 7: "bad_bound", 8: "missing_value", 9: "reversed",
                      10: "bad_bound"}
