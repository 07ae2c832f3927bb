"""pollengrid: Spark jobs for a gridded airborne-allergen forecast service.

The library turns landed forecast grids into a validated serving table, geocodes a
gazetteer onto the forecast grid, and answers outlook, series and suggestion requests
for whole request logs at once. Every public function takes and returns Spark
DataFrames or Columns; nothing is collected to the driver.
"""

__all__ = ["model", "functions", "operators", "sources", "plans", "streaming", "jobs"]
