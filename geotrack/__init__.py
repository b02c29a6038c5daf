"""geotrack: location-history recording and querying on Apache Spark.

The package turns device position reports (message-bus payloads or recorder
log files) into a de-duplicated location store and answers the questions a
location-history service asks of it: who and what is recorded, filtered
history, latest positions, box and radius search, tracks as GeoJSON and GPX,
stops, trips, bounds and density grids.

Layout:
  functions/  column expressions (geometry, JSON decoding, time, text)
  sources/    readers for the stores, the message stream and the log tree
  operators/  DataFrame -> DataFrame building blocks
  plans/      ready-made jobs over a folder of tables, one function per report
  streaming/  the live recorder (Structured Streaming, foreachBatch)
"""

from geotrack.session import ensure_conf, work_dir

__all__ = ["ensure_conf", "work_dir"]
