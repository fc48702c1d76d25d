"""airspark: air-quality and weather analytics on Spark DataFrames.

Every public function takes and returns Spark DataFrames (or Columns) and is
keyed by ``station_id``, so one code path serves one station or a whole
monitoring network.  Subpackages:

- ``sources``    landed tables and payloads to typed rows (JSON, archive, requests)
- ``functions``  column expressions: the 0-500 index, calendar, ratios, parsing
- ``operators``  per-station windows, fills, aggregates and statistics
- ``plans``      composite jobs: daily index, feature tables, forecasts, feature store
- ``models``     MLlib training, scoring and Shapley attributions
- ``streaming``  Structured Streaming versions of the hourly refresh jobs
"""

__version__ = "0.1.0"
