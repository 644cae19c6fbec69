"""almanac: daily station summaries of weather sensor readings on Spark.

Readings are wide rows, one per station and reading time, with text
timestamps.  The library turns them into one row per station and day giving
the minimum, maximum, first and last value of a chosen measure, reports
which station-days are complete, releases days from a stream as they fill,
and accepts custom preparation and query stages.  Everything is expressed
with the DataFrame and Structured Streaming APIs so Catalyst plans it.
"""

__all__ = ["columns"]
