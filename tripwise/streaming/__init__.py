"""Structured Streaming jobs.

Sources are folders of Parquet files that arrive over time (trip CSV lines as
``file_name, line_no, line`` rows, or dock events), each from
one table's files. Every job keeps its progress in a checkpoint folder and writes its
output so that re-running a micro-batch replaces that batch's own files: a stopped
and restarted job neither loses nor repeats rows.
"""
