"""tripwise: route analytics for shared-vehicle trip data on Apache Spark.

Every operator is a DataFrame (or Structured Streaming) transformation:

* ``tripwise.sources``   -- reading trip CSV lines, report requests, trip feeds and
  trip stores, and writing reports (text, chart JSON, saved top lists).
* ``tripwise.functions`` -- column expressions: CSV field splitting, time keys, route keys.
* ``tripwise.operators`` -- filters, counts, rankings, name resolution, dock-event
  pairing, graph reachability and approximate summaries.
* ``tripwise.plans``     -- end-to-end jobs and the named queries built from them.
* ``tripwise.streaming`` -- streaming capture, counting and pairing.
"""

__version__ = "0.1.0"
