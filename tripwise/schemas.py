"""Column names and schemas shared by the jobs."""

from pyspark.sql import types as T

TRIP_FEED_COLUMNS = [
    "trip_id", "board_id", "user_id", "user_type", "start_time", "stop_time",
    "duration_s", "start_station_id", "start_station_name", "end_station_id",
    "end_station_name", "recorded_at",
]

# The columns every "keep these trips" report returns.
TRIP_LIST_COLUMNS = ["trip_id", "start_time", "start_station_id", "end_station_id", "user_id"]

TRIP_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

DOCK_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("board_id", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Stored trips, as written by the CSV load job and the capture stream.
STORED_TRIP_COLUMNS = [
    "file_name", "line_no", "start_time", "trip_date", "start_station_id",
    "start_station_name", "end_station_id", "end_station_name", "user_id",
]

QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reject_reason"]

# Outcomes of trip line validation, in the order they are tested.
REJECT_REASONS = ["blank", "non_numeric", "bad_time", "missing_station"]
LINE_OUTCOMES = ["valid"] + REJECT_REASONS

PAIRED_TRIP_COLUMNS = [
    "return_event_id", "board_id", "user_id", "start_time", "start_station_id",
    "stop_time", "end_station_id",
]
