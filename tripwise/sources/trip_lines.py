"""Trip CSV lines: scanning, typing and validation.

Lines are kept as rows ``(file_name, line_no, line)``; fields are read by position,
never through the header. A line is rejected for the first reason that applies:

* ``blank``           -- only white space;
* ``non_numeric``     -- field 0 is not a decimal number (this catches headers);
* ``bad_time``        -- field 1 is not a real ``M/d/yyyy H:mm:ss`` date-time;
* ``missing_station`` -- fewer than 9 fields, or field 3 or 7 empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions.csv_fields import clean_field, csv_fields, is_blank, raw_fields
from tripwise.functions.time_keys import parse_us_datetime
from tripwise.schemas import LINE_OUTCOMES, TRIP_LINE_SCHEMA
from tripwise.session import new_work_dir

DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
WHOLE_NUMBER = r"^[+-]?\d+$"


def read_trip_lines(spark: SparkSession, path: str) -> DataFrame:
    """Trip lines stored as a table of ``(file_name, line_no, line)``."""
    return spark.read.schema(TRIP_LINE_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of the text files at ``path``: ``file_name, line_no, line``.

    ``file_name`` is the file's full path and ``line_no`` counts from 1. Only line feeds
    end lines, so carriage returns stay in ``line``; blank lines count, final ones too.
    Spark reads a large file in blocks. The lines are first saved with their block and
    their place in it, and a line's number is its place plus the lines of all earlier
    blocks of its file, so that no file has to fit into one task.
    """
    work = new_work_dir(spark, "text-lines")
    spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")).write.parquet(f"{work}/lines")
    lines = spark.read.parquet(f"{work}/lines")
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "file_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")
    ).write.parquet(f"{work}/blocks")
    return lines.join(spark.read.parquet(f"{work}/blocks"), ["file_name", "block"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) or null when the line is shorter."""
    return F.get(fields, i)


def empty_to_null(col: Column) -> Column:
    return F.when(col != "", col)


def scan_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (trimmed, unquoted) and ``n_fields``; no line is dropped."""
    return lines.withColumn("fields", csv_fields(F.col("line"))) \
        .withColumn("n_fields", F.size("fields").cast("int"))


def reject_reason(blank: Column, f0: Column, start_time: Column, n_fields: Column,
                  f3: Column, f7: Column) -> Column:
    """The first failing check's name, or null for a valid line."""
    return (F.when(blank, "blank")
            .when(f0.isNull() | ~f0.rlike(DECIMAL_NUMBER), "non_numeric")
            .when(start_time.isNull(), "bad_time")
            .when((n_fields < 9) | (f3 == "") | (f7 == ""), "missing_station"))


def _fields_of(lines: DataFrame, used: list[int]) -> DataFrame:
    """Lines with ``_blank``, ``_n`` (field count), the cleaned fields ``_f<i>`` for
    ``used`` and ``_start`` (field 1 as a date-time); absent fields are null.

    The split, the cleaning and the date parse are computed once per line inside a
    one-row ``inline`` generator. Without it, Catalyst would push a later filter on
    the reject reason below the projection and inline the regex split into every
    reference to a field.
    """
    raw = lines.withColumn("_blank", is_blank(F.col("line"))) \
        .withColumn("_raw", raw_fields(F.col("line")))
    blank = F.col("_blank")

    def cleaned(i: int) -> Column:
        return F.when(~blank, clean_field(F.get(F.col("_raw"), i)))

    parts = [F.when(blank, F.lit(0)).otherwise(F.size("_raw")).alias("_n"),
             *[cleaned(i).alias(f"_f{i}") for i in used],
             parse_us_datetime(cleaned(1)).alias("_start")]
    once = F.inline(F.array(F.struct(*parts)))
    return raw.select(*lines.columns, "_blank", once)


def typed_fields(lines: DataFrame) -> DataFrame:
    """Typed trip fields of every line; unparsable or absent values are null."""
    fs = _fields_of(lines, [0, 3, 4, 7, 8, 9])
    f0 = F.col("_f0")
    return fs.select(
        "file_name", "line_no",
        F.when(f0.rlike(WHOLE_NUMBER), f0.try_cast("bigint")).alias("duration_s"),
        F.col("_start").alias("start_time"),
        empty_to_null(F.col("_f3")).alias("start_station_id"),
        empty_to_null(F.col("_f4")).alias("start_station_name"),
        empty_to_null(F.col("_f7")).alias("end_station_id"),
        empty_to_null(F.col("_f8")).alias("end_station_name"),
        empty_to_null(F.col("_f9")).alias("user_id"),
    )


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``reject_reason`` (null when valid) and its typed trip columns."""
    fs = _fields_of(lines, [0, 3, 4, 7, 8, 9, 10])
    reason = reject_reason(F.col("_blank"), F.col("_f0"), F.col("_start"), F.col("_n"),
                           F.col("_f3"), F.col("_f7"))
    return fs.select(
        "file_name", "line_no", "line",
        reason.alias("reject_reason"),
        F.col("_start").alias("start_time"),
        empty_to_null(F.col("_f3")).alias("start_station_id"),
        empty_to_null(F.col("_f4")).alias("start_station_name"),
        empty_to_null(F.col("_f7")).alias("end_station_id"),
        empty_to_null(F.col("_f8")).alias("end_station_name"),
        empty_to_null(F.col("_f9")).alias("user_id"),
        empty_to_null(F.col("_f10")).alias("board_id"),
    )


VALID_TRIP_COLUMNS = [
    "file_name", "line_no", "start_time", "start_station_id", "start_station_name",
    "end_station_id", "end_station_name", "user_id", "board_id",
]


def save_checked_lines(lines: DataFrame) -> DataFrame:
    """``checked_lines`` read back from a table, so that several outputs share one parse.

    Valid lines are kept as trips only; ``line`` is null for them.
    """
    spark = lines.sparkSession
    work = new_work_dir(spark, "checked-lines")
    checked_lines(lines).withColumn("line", F.when(F.col("reject_reason").isNotNull(), F.col("line"))) \
        .write.parquet(work)
    return spark.read.parquet(work)


def outcome(checked: DataFrame) -> Column:
    return F.coalesce(checked["reject_reason"], F.lit("valid"))


def outcome_frame(spark: SparkSession) -> DataFrame:
    """The five outcomes, so that counts can show zeros."""
    return spark.createDataFrame([(o, i) for i, o in enumerate(LINE_OUTCOMES)],
                                 "outcome string, outcome_order int")


def ingest_stats(checked: DataFrame) -> DataFrame:
    """Lines per outcome over all lines: exactly one row per outcome, zeros included.

    A single pass of conditional counts (map-side partial aggregation, one tiny
    shuffle), unpivoted into rows.
    """
    counts = checked.agg(*[F.count_if(outcome(checked) == o).alias(o) for o in LINE_OUTCOMES])
    stacked = ", ".join(f"'{o}', `{o}`" for o in LINE_OUTCOMES)
    return counts.selectExpr(f"stack({len(LINE_OUTCOMES)}, {stacked}) as (outcome, lines)") \
        .select("outcome", F.col("lines").cast("bigint"))


def ingest_stats_per_file(checked: DataFrame) -> DataFrame:
    """Lines per (file, outcome) for the outcomes that occur in the file."""
    return checked.groupBy("file_name", outcome(checked).alias("outcome")) \
        .agg(F.count(F.lit(1)).alias("lines"))
