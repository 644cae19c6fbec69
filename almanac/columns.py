"""Column vocabulary shared by every stage.

Readings tables use snake-case names; CSV feeds use the header names below.
The standard header, in order, is the one weather-station exports carry.
"""

from __future__ import annotations

# The standard CSV header of a station export, in its usual order.
STANDARD_HEADER = (
    "Station Name",
    "Measurement Timestamp",
    "Air Temperature",
    "Wet Bulb Temperature",
    "Humidity",
    "Rain Intensity",
    "Interval Rain",
    "Total Rain",
    "Precipitation Type",
    "Wind Direction",
    "Wind Speed",
    "Maximum Wind Speed",
    "Barometric Pressure",
    "Solar Radiation",
    "Heading",
    "Battery Life",
    "Measurement Timestamp Label",
    "Measurement ID",
)

# Header names whose values stay text; every other header column is a double.
TEXT_HEADERS = (
    "Station Name",
    "Measurement Timestamp",
    "Measurement Timestamp Label",
    "Measurement ID",
)

STATION = "station_name"
TIMESTAMP = "measurement_timestamp"
TIMESTAMP_LABEL = "measurement_timestamp_label"
MEASUREMENT_ID = "measurement_id"
SOURCE_FILE = "source_file"
LINE_NO = "line_no"
DATE = "Date"
TIME_12H = "time_12h"
TIME_24H = "time_24h"
DAY_KEY = "day_key"
DEFAULT_MEASURE = "air_temperature"


def snake(header_name: str) -> str:
    """Column name for a header name: lower case, blanks as underscores."""
    return header_name.strip().lower().replace(" ", "_")


# The fourteen sensor measures, in header order, as table column names.
MEASURES = tuple(snake(h) for h in STANDARD_HEADER if h not in TEXT_HEADERS)

# Header name of each table column, e.g. wind_speed -> "Wind Speed".
HEADER_OF = {snake(h): h for h in STANDARD_HEADER}
