"""dockcast: bike-share availability analytics on Spark.

Loads station snapshots, dock readings, hourly weather documents, forecast runs and trips
into typed tables, summarises usage and availability, joins readings to the weather of their
city and hour, trains a linear classifier for "this station has no bikes", scores forecast
runs in batch or as a stream, and builds the station-by-hour availability board.

Every operator is a function from DataFrames to a DataFrame built from Spark SQL
expressions, so Catalyst can push filters and projections into the scans and plan the
joins and shuffles.
"""

__version__ = "0.1.3"
