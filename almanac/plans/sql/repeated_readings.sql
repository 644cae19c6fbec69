-- Reading times reported more than once, with distinct versions.
select station_name, measurement_timestamp, count(*) as n,
  count(distinct (air_temperature, wet_bulb_temperature, humidity, rain_intensity, interval_rain, total_rain, precipitation_type,
    wind_direction, wind_speed, maximum_wind_speed, barometric_pressure, solar_radiation, heading, battery_life,
    measurement_timestamp_label, measurement_id)) as versions
from readings group by 1, 2 having count(*) > 1
