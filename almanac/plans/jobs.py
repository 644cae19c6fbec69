"""Named jobs over a folder of tables.

Each function takes a session and the folder holding ``readings``,
``late_readings``, ``logger_readings``, ``reading_lines`` and ``station_sites``
(as Parquet), runs the whole job over every row, and returns the result as a DataFrame.  Jobs that must
write output (CSV folders, quarantine and summary tables) write it under a
fresh folder in the session's work area and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac import columns as C
from almanac.operators import (
    areas,
    audit,
    bounds,
    coverage,
    current,
    hourly,
    late,
    loading,
    merge,
    monthly,
    neighbours,
    outages,
    prepare,
    profile,
    rain,
    summary,
)
from almanac.operators import sequence as sq
from almanac.plans import stages, summary_table
from almanac.session import new_work_dir
from almanac.sources import lines as L
from almanac.sources import csvfiles, sinks, tables

MEASURE_NAMES_TO_CHECK = ["Air Temperature", "air temperature", "Wind Speed", "Sensor Temperature", "Visibility"]


# ---- the file job and its summary variants --------------------------------------------


def summary_csv_job(
    spark: SparkSession,
    readings: DataFrame,
    out_dir: str,
    measure: str = C.DEFAULT_MEASURE,
    label: str | None = None,
    order: str = summary.ID_ORDER,
) -> DataFrame:
    """Summarise, sort by Date text then station and write headed CSV; returns the summary.

    The measure is checked against the schema before any row is read.  The
    rows are computed once and kept as a table, from which the CSV is written:
    CSV text cannot tell an empty name from a missing one.
    """
    prepare.check_measure(readings.columns, measure)
    result = tables.kept(summary.daily_summary(readings, measure, order=order, label=label), "summary_rows")
    result = summary.sort_by_date_text(result)
    sinks.write_summary_csv(result, out_dir, summary.header_label(measure, label))
    return result


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily low, high, first and last air temperature, in ID order, as CSV."""
    return summary_csv_job(spark, tables.readings(spark, root), new_work_dir(spark, "daily_summary"))


def daily_summary_clock(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary with midnight opening the day (clock order)."""
    return summary.daily_summary(tables.readings(spark, root), order=summary.CLOCK_ORDER)


def daily_min_max(spark: SparkSession, root: str) -> DataFrame:
    r = tables.readings(spark, root).select(C.STATION, C.TIMESTAMP, C.DEFAULT_MEASURE)
    v = summary.skip_nan(F.col(C.DEFAULT_MEASURE))
    return r.groupBy(C.STATION, prepare.ts.date_text(C.TIMESTAMP).alias(C.DATE)).agg(
        F.min(v).alias("min_temp"), F.max(v).alias("max_temp")
    )


TOP_RANGES = 10


def top_daily_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The ten station-days with the widest daily air temperature range."""
    return summary.widest_ranges(daily_min_max(spark, root), TOP_RANGES)


def daily_first(spark: SparkSession, root: str) -> DataFrame:
    return summary.daily_summary(tables.readings(spark, root)).select(C.STATION, C.DATE, "first_temp")


def daily_last(spark: SparkSession, root: str) -> DataFrame:
    return summary.daily_summary(tables.readings(spark, root)).select(C.STATION, C.DATE, "last_temp")


def daily_summary_measure(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary of wind speed, labelled by the measure's name."""
    return summary.daily_summary(tables.readings(spark, root), "wind_speed")


def labeled_summary(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary of maximum wind speed under the caller's label Gust."""
    return summary.daily_summary(tables.readings(spark, root), "maximum_wind_speed", label="Gust")


def sorted_summary(spark: SparkSession, root: str) -> DataFrame:
    return summary.sort_by_date_text(summary.daily_summary(tables.readings(spark, root)))


def sorted_summary_calendar(spark: SparkSession, root: str) -> DataFrame:
    return summary.sort_by_calendar(summary.daily_summary(tables.readings(spark, root)))


def union_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Main-load and late summaries appended, each tagged with its source."""
    main = summary.daily_summary(tables.readings(spark, root))
    lr = sq.number_sequence(tables.late_readings(spark, root), "arrival_no")
    late_sum = summary.sequenced_summary(lr, C.DEFAULT_MEASURE)
    return summary.union_summaries({"readings": main, "late_readings": late_sum})


def daily_summary_all_stations_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per date with all stations' daily summaries side by side."""
    return summary.stations_side_by_side(summary.daily_summary(tables.readings(spark, root)))


def monthly_station_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly air temperature per station, from its daily lows and highs."""
    return monthly.monthly_station_report(tables.readings(spark, root))


def area_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily air temperature of each stretch of shore, from its stations' lows and highs."""
    return areas.area_daily_summary(tables.readings(spark, root), tables.station_sites(spark, root))


def all_measures_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every measure's daily summary in long form, from one pass."""
    r = tables.readings(spark, root).select(C.STATION, C.TIMESTAMP, C.MEASUREMENT_ID, *C.MEASURES, C.SOURCE_FILE, C.LINE_NO)
    return summary.long_form(sq.file_line_sequence(r))


# ---- single stages ---------------------------------------------------------------------


def select_measure(spark: SparkSession, root: str) -> DataFrame:
    return prepare.select_measure(tables.readings(spark, root), C.DEFAULT_MEASURE)


def parsed_readings(spark: SparkSession, root: str) -> DataFrame:
    return prepare.parsed_readings(tables.readings(spark, root), C.DEFAULT_MEASURE)


def split_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return prepare.split_timestamp(tables.readings(spark, root))


def id_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    return prepare.id_time_of_day(tables.readings(spark, root))


def station_day_key(spark: SparkSession, root: str) -> DataFrame:
    return prepare.station_day_key(tables.readings(spark, root))


# ---- coverage --------------------------------------------------------------------------


def day_counts(spark: SparkSession, root: str) -> DataFrame:
    return coverage.day_counts(tables.readings(spark, root))


def complete_days(spark: SparkSession, root: str) -> DataFrame:
    return coverage.complete_days(tables.readings(spark, root))


def overfull_days(spark: SparkSession, root: str) -> DataFrame:
    return coverage.overfull_days(tables.readings(spark, root))


ROW_COPY = (C.STATION, C.TIMESTAMP, C.MEASUREMENT_ID, C.DEFAULT_MEASURE, C.SOURCE_FILE, C.LINE_NO)


def complete_day_rows(spark: SparkSession, root: str) -> DataFrame:
    return coverage.complete_day_rows(tables.readings(spark, root).select(*ROW_COPY))


def pending_day_rows(spark: SparkSession, root: str) -> DataFrame:
    return coverage.pending_day_rows(tables.readings(spark, root).select(*ROW_COPY))


def complete_day_summary(spark: SparkSession, root: str) -> DataFrame:
    rows = coverage.complete_day_rows(tables.readings(spark, root).select(*ROW_COPY))
    return summary.daily_summary(rows)


def pending_day_summary(spark: SparkSession, root: str) -> DataFrame:
    rows = coverage.pending_day_rows(tables.readings(spark, root).select(*ROW_COPY))
    return summary.daily_summary(rows)


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage.station_coverage(tables.readings(spark, root))


def missing_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per station-day key, the hours of the day no reading covers."""
    return profile.missing_hours(tables.readings(spark, root))


def station_gap_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each station's outages, across midnights and whole missing days."""
    return outages.station_gap_runs(tables.readings(spark, root))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per station and hour of day: readings and mean, low and high air temperature."""
    return profile.hourly_profile(tables.readings(spark, root))


def hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """An unbroken hourly air temperature series per station, missing hours interpolated."""
    return hourly.hourly_series(tables.readings(spark, root))


def rain_events(spark: SparkSession, root: str) -> DataFrame:
    """Each station's rain events with their rainfall and strongest gust."""
    return rain.rain_events(tables.readings(spark, root))


# ---- audits ----------------------------------------------------------------------------


def id_time_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return audit.id_time_mismatch(tables.readings(spark, root))


def repeated_readings(spark: SparkSession, root: str) -> DataFrame:
    return audit.repeated_readings(tables.readings(spark, root))


def out_of_range_readings(spark: SparkSession, root: str) -> DataFrame:
    """Impossible sensor values in loaded readings and in unchecked logger exports."""
    return bounds.out_of_range(tables.readings(spark, root).unionByName(tables.logger_readings(spark, root)))


def logger_neighbour_check(spark: SparkSession, root: str) -> DataFrame:
    """Unchecked logger temperatures beside what nearby stations reported in the same hour."""
    loaded, sites = tables.readings(spark, root), tables.station_sites(spark, root)
    return neighbours.neighbour_check(tables.logger_readings(spark, root), loaded, sites)


def midnight_order_diff(spark: SparkSession, root: str) -> DataFrame:
    r = tables.readings(spark, root).select(*ROW_COPY)
    return audit.midnight_order_diff(sq.file_line_sequence(r))


def measure_check(spark: SparkSession, root: str) -> DataFrame:
    return L.measure_check(tables.reading_lines(spark, root), MEASURE_NAMES_TO_CHECK)


def feed_header_check(spark: SparkSession, root: str) -> DataFrame:
    return L.header_check(tables.reading_lines(spark, root))


# ---- late readings ---------------------------------------------------------------------


def current_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings once late rows have corrected and completed them."""
    return current.current_readings(tables.readings(spark, root), tables.late_readings(spark, root))


def merged_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return late.merged_daily_summary(tables.readings(spark, root), tables.late_readings(spark, root))


def late_affected_days(spark: SparkSession, root: str) -> DataFrame:
    return late.late_affected_days(tables.readings(spark, root), tables.late_readings(spark, root))


def late_summary_changes(spark: SparkSession, root: str) -> DataFrame:
    return late.late_summary_changes(tables.readings(spark, root), tables.late_readings(spark, root))


def summary_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Build the summary table from readings, merge late rows, return the table."""
    table = new_work_dir(spark, "summary_table")
    summary_table.build(spark, table, merge.summary_state(late.sequenced_main(tables.readings(spark, root))))
    summary_table.merge_late(spark, table, merge.summary_state(late.sequenced_late(tables.late_readings(spark, root))))
    return summary_table.read_summary(spark, table)


# ---- CSV text feeds --------------------------------------------------------------------


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    return L.scan_lines(tables.reading_lines(spark, root))


def csv_scan_overrides(spark: SparkSession, root: str) -> DataFrame:
    return L.scan_lines(tables.reading_lines(spark, root), {"humidity": "bigint", "precipitation_type": "string"})


def csv_scan_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines, written to a quarantine table and read back from it."""
    out = new_work_dir(spark, "quarantine")
    L.rejects(tables.reading_lines(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def lenient_cast(spark: SparkSession, root: str) -> DataFrame:
    bound = L.bind_text(L.with_headers(tables.reading_lines(spark, root)), ("Air Temperature",))
    return bound.select("line_id", F.col("air_temperature").alias("raw"), L.numbers.lenient_double("air_temperature").alias("value"))


def lines_summary(rows: DataFrame, measure: str = C.DEFAULT_MEASURE, order: str = summary.ID_ORDER) -> DataFrame:
    """Daily summary of typed line rows, ties to the smallest line_id."""
    return summary.sequenced_summary(sq.number_sequence(rows, "line_id"), measure, order)


def lines_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily air temperature summary of all feeds; every header must have the measure."""
    L.require_measure(tables.reading_lines(spark, root))
    return lines_summary(csv_scan(spark, root))


def csv_files_summary(spark: SparkSession, path: str) -> DataFrame:
    """Daily air temperature summary of the headed CSV files under ``path``, also written as CSV.

    Stops before data is read when a file's header lacks the measure.  Ties go
    to the smallest file name, then line.
    """
    headers = csvfiles.file_headers(spark, path)
    L.require_measure(headers)
    bound = L.join_headers(L.filled_lines(csvfiles.file_lines(spark, path)), L.feed_headers(headers))
    rows = L.typed(L.bind_text(bound), keep=("line_id",)).select("*", "line_id.*")
    result = summary.sort_by_date_text(tables.kept(summary.sequenced_summary(rows, C.DEFAULT_MEASURE), "summary_rows"))
    sinks.write_summary_csv(result, new_work_dir(spark, "csv_files_summary"))
    return result


def strict_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """The file job in strict mode: any non-number measure text fails the job.

    The summary is written to a staging folder and only renamed into place
    after the write commits, so a failed run leaves no output folder.
    """
    L.require_measure(tables.reading_lines(spark, root))
    measure_header = C.HEADER_OF[C.DEFAULT_MEASURE]
    bound = L.bind_text(L.with_headers(tables.reading_lines(spark, root)))
    rows = L.typed(bound.withColumn(C.DEFAULT_MEASURE, L.numbers.strict_double(C.DEFAULT_MEASURE, measure_header)), {C.DEFAULT_MEASURE: "string"})
    rows = rows.withColumn(C.DEFAULT_MEASURE, F.col(C.DEFAULT_MEASURE).cast("double"))
    out = new_work_dir(spark, "strict_summary")
    staging = out + ".staging"
    sinks.write_summary_csv(summary.sort_by_date_text(lines_summary(rows)), staging)
    _rename(spark, staging, out)
    return sinks.read_summary_csv(spark, out)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    jvm = spark.sparkContext._jvm
    s = jvm.org.apache.hadoop.fs.Path(src)
    fs = s.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(s, jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not move {src} to {dst}")


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """The summary written as headed CSV; returns the written data lines."""
    out = new_work_dir(spark, "summary_csv")
    sinks.write_summary_csv(summary.daily_summary(tables.readings(spark, root)), out)
    return sinks.csv_data_lines(spark, out)


# ---- adding to the readings table -------------------------------------------------------


def load_feeds(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Append the lines of CSV feeds to the readings table at ``table``, no reading time twice; returns counts per feed.

    Malformed lines go to ``quarantine``.  The table is written last, so a job
    that failed can run again, and a second run loads nothing.
    """
    readings = spark.read.parquet(table)
    classified = tables.kept(loading.classified_lines(lines, readings), "classified_lines")
    of_class = lambda name: classified.where(F.col("class") == name)
    of_class(loading.MALFORMED).select("line_id", "feed", "line_no", "line").write.mode("overwrite").parquet(quarantine)
    new = of_class(loading.LOADED).withColumn(C.SOURCE_FILE, F.col("feed"))
    _append(new, readings, table)
    return loading.class_counts(lines, classified)


def backfill(spark: SparkSession, exports: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Append the exported readings that fill holes in the table at ``table``; returns them.

    Exports with an impossible value go to ``quarantine``.  The table is written
    last, and a second run adds nothing.
    """
    readings = spark.read.parquet(table)
    new = tables.kept(loading.missing_readings(exports, readings), "missing_readings")
    exports.where(bounds.is_faulty()).write.mode("overwrite").parquet(quarantine)
    _append(new, readings, table)
    return new


def _append(new: DataFrame, readings: DataFrame, table: str) -> None:
    new.select(*(F.col(f.name).cast(f.dataType) for f in readings.schema)).write.mode("append").parquet(table)


# ---- custom stages ---------------------------------------------------------------------


def custom_parser(spark: SparkSession, root: str) -> DataFrame:
    """The summary with a caller's parser that folds station-name variants."""
    return stages.run_stages(tables.readings(spark, root), parser=stages.trimmed_station_parser)


def custom_query(spark: SparkSession, root: str) -> DataFrame:
    """The job with a caller's query stage: row counts and daily range."""
    return stages.run_stages(tables.readings(spark, root), query=stages.reading_count_query())

