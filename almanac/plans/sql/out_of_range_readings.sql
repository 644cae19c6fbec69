with checked as (
  select * from readings union all by name select * from logger_readings
)
select source_file, line_no, station_name, measurement_timestamp, measure, value
from (
  unpivot checked
  on humidity, battery_life, wind_speed, maximum_wind_speed, rain_intensity, interval_rain, total_rain
  into name measure value value
)
where not isnan(value) and (value < 0 or (value > 100 and measure in ('humidity', 'battery_life')))
