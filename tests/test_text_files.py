"""Exported CSV text files read straight from disk into numbered lines."""

from __future__ import annotations

import os

from tripwise.sources.trip_lines import checked_lines, read_text_lines


def test_text_files_keep_every_line_with_its_number(spark, workdir):
    # Made-up export files: one with Unix line ends, one with CRLF and a blank line.
    unix = '"d","t"\n"600","9/1/2016 00:00:00","","1","A","","","2","B","u1"\n'
    crlf = '"d","t"\r\n\r\n"60","9/2/2016 00:00:00","","3","C","","","4","D",""\r\n'
    for name, text in [("a.csv", unix), ("b.csv", crlf)]:
        with open(os.path.join(workdir, name), "w", newline="") as fh:
            fh.write(text)
    lines = read_text_lines(spark, workdir)
    got = {(os.path.basename(r.file_name), r.line_no): r.line for r in lines.collect()}
    assert len(got) == 5
    assert got[("b.csv", 2)] == "\r"
    reasons = {(os.path.basename(r.file_name), r.line_no): r.reject_reason
               for r in checked_lines(lines).collect()}
    assert reasons == {("a.csv", 1): "non_numeric", ("a.csv", 2): None,
                       ("b.csv", 1): "non_numeric", ("b.csv", 2): "blank", ("b.csv", 3): None}


def test_a_file_read_in_many_blocks_keeps_its_numbers(spark, workdir):
    # Made-up lines of uneven length, with blank ones and two at the end of the file.
    want = [f"{i}," + "x" * (i * 37 % 101) if i % 11 else "" for i in range(3000)] + ["", ""]
    with open(os.path.join(workdir, "large.csv"), "w", newline="") as fh:
        fh.write("\n".join(want) + "\n")
    with open(os.path.join(workdir, "small.csv"), "w", newline="") as fh:
        fh.write("no line feed at the end")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = read_text_lines(spark, workdir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    large = sorted((r.line_no, r.line) for r in rows if r.file_name.endswith("large.csv"))
    assert large == list(enumerate(want, 1))
    assert [(r.line_no, r.line) for r in rows if r.file_name.endswith("small.csv")] == [(1, "no line feed at the end")]
