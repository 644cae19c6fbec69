"""Structured Streaming over arriving CSV text and late readings.

Uploads of CSV lines, or CSV files as they land in a folder, are first loaded into
a table of typed readings, each line bound by its own header (:mod:`lines`).
Streams over that table keep running summaries with Spark's own aggregation, or
release whole station-days once they hold enough readings (:mod:`summaries`,
:mod:`days`).  Nothing is dropped as late: no watermark is used, because lines
arrive newest first and a day closes by count, not by time.
"""
