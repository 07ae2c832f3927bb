"""Ready-to-run jobs over a folder of the service's tables.

Each job takes a SparkSession and the folder holding `grib_messages`, `live_forecast`,
`gazetteer_lines`, `outlook_requests` and `watch_points` (one Parquet dataset each)
and returns a DataFrame. Jobs that write (silver runs, versioned tables, CSV extracts,
quarantines, reports) write into a fresh folder under the cluster's shared folder,
`spark.checkpoint.dir`. Beside most jobs, `<NAME>_SQL` states in DuckDB SQL what the
job returns, over the same tables registered as views.
"""
