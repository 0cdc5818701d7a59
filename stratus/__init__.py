"""stratus: forecast snapshots to analysis-ready time-series tables on Spark.

The package turns nested JSON weather-forecast documents into flat, typed
forecast rows and runs the jobs around that transform: storing raw
responses, choosing current snapshots, profiling, deduplicating, loading a
warehouse table, summarising it, and ingesting new snapshots as a stream.

Layout:

* ``functions`` -- Column -> Column scalar helpers (time text, units,
  names, URLs, redaction, JSON parsing).
* ``sources``   -- readers and writers for the snapshot store, the fetch
  log, the request list and the forecast table.
* ``operators`` -- DataFrame -> DataFrame building blocks (flatten,
  deduplicate, audit, store reports, fetch reports, analytics).
* ``plans``     -- end-to-end jobs that take a session and a data folder.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
