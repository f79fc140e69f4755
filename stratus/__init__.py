"""stratus: Spark-native analytics for city weather observations.

The package turns raw station data (a site file, a long reading feed, wide CSV
sheets, message-queue blocks and zone/country boundary polygons) into clean
observations and answers the questions asked of them: clear-sky cities,
monthly country statistics and seasonal temperature gaps.  Every operator is a
plain function from DataFrames to DataFrames; the work runs in Spark.

Layout
------
``functions``  column expressions: number and time parsing, local clocks,
               distances on the sphere.
``sources``    readers and writers for the input formats.
``operators``  cleaning, enrichment, spatial joins, aggregates, result tables,
               clustering.
``plans``      end-to-end jobs that load the tables of a data folder.
``streaming``  Structured Streaming versions of the ingest and the queries.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
