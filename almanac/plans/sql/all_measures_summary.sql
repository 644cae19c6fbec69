-- Every measure's daily summary, one row per station-day and measure.
with p as (select *, split_part(measurement_timestamp, ' ', 1) as d, case when regexp_full_match(right(measurement_id, 4), '[0-9]{4}') then cast(right(measurement_id, 4) as bigint) end as t from readings)
select station_name, d as "Date", 'air_temperature' as measure, min(case when isnan(air_temperature) then null else air_temperature end) as "Min", max(case when isnan(air_temperature) then null else air_temperature end) as "Max",
  first(air_temperature order by t, source_file, line_no) filter (where t is not null) as "First",
  first(air_temperature order by t desc, source_file, line_no) filter (where t is not null) as "Last" from p group by station_name, d
union all
select station_name, d as "Date", 'wet_bulb_temperature' as measure, min(case when isnan(wet_bulb_temperature) then null else wet_bulb_temperature end) as "Min", max(case when isnan(wet_bulb_temperature) then null else wet_bulb_temperature end) as "Max",
  first(wet_bulb_temperature order by t, source_file, line_no) filter (where t is not null) as "First",
  first(wet_bulb_temperature order by t desc, source_file, line_no) filter (where t is not null) as "Last" from p group by station_name, d
union all
select station_name, d as "Date", 'humidity' as measure, min(case when isnan(humidity) then null else humidity end) as "Min", max(case when isnan(humidity) then null else humidity end) as "Max",
  first(humidity order by t, source_file, line_no) filter (where t is not null) as "First",
  first(humidity order by t desc, source_file, line_no) filter (where t is not null) as "Last" from p group by station_name, d
union all
select station_name, d as "Date", 'rain_intensity' as measure, min(case when isnan(rain_intensity) then null else rain_intensity end) as "Min", max(case when isnan(rain_intensity) then null else rain_intensity end) as "Max",
  first(rain_intensity order by t, source_file, line_no) filter (where t is not null) as "First",
  first(rain_intensity order by t desc, source_file, line_no) filter (where t is not null) as "Last" from p group by station_name, d
union all
select station_name, d as "Date", 'interval_rain' as measure, min(case when isnan(interval_rain) then null else interval_rain end) as "Min", max(case when isnan(interval_rain) then null else interval_rain end) as "Max",
  first(interval_rain order by t, source_file, line_no) filter (where t is not null) as "First",
  first(interval_rain order by t desc, source_file, line_no) filter (where t is not null) as "Last" from p group by station_name, d
union all
select station_name, d as "Date", 'total_rain' as measure, min(case when isnan(total_rain) then null else total_rain end) as "Min", max(case when isnan(total_rain) then null else total_rain end) as "Max",
  first(total_rain order by t, source_file, line_no) filter (where t is not null) as "First",
  first(total_rain order by t desc, source_file, line_no) filter (where t is not null) as "Last" from p group by station_name, d
union all
select station_name, d as "Date", 'precipitation_type' as measure, min(case when isnan(precipitation_type) then null else precipitation_type end) as "Min", max(case when isnan(precipitation_type) then null else precipitation_type end) as "Max",
  first(precipitation_type order by t, source_file, line_no) filter (where t is not null) as "First",
  first(precipitation_type order by t desc, source_file, line_no) filter (where t is not null) as "Last" from p group by station_name, d
union all
select station_name, d as "Date", 'wind_direction' as measure, min(case when isnan(wind_direction) then null else wind_direction end) as "Min", max(case when isnan(wind_direction) then null else wind_direction end) as "Max",
  first(wind_direction order by t, source_file, line_no) filter (where t is not null) as "First",
  first(wind_direction order by t desc, source_file, line_no) filter (where t is not null) as "Last" from p group by station_name, d
union all
select station_name, d as "Date", 'wind_speed' as measure, min(case when isnan(wind_speed) then null else wind_speed end) as "Min", max(case when isnan(wind_speed) then null else wind_speed end) as "Max",
  first(wind_speed order by t, source_file, line_no) filter (where t is not null) as "First",
  first(wind_speed order by t desc, source_file, line_no) filter (where t is not null) as "Last" from p group by station_name, d
union all
select station_name, d as "Date", 'maximum_wind_speed' as measure, min(case when isnan(maximum_wind_speed) then null else maximum_wind_speed end) as "Min", max(case when isnan(maximum_wind_speed) then null else maximum_wind_speed end) as "Max",
  first(maximum_wind_speed order by t, source_file, line_no) filter (where t is not null) as "First",
  first(maximum_wind_speed order by t desc, source_file, line_no) filter (where t is not null) as "Last" from p group by station_name, d
union all
select station_name, d as "Date", 'barometric_pressure' as measure, min(case when isnan(barometric_pressure) then null else barometric_pressure end) as "Min", max(case when isnan(barometric_pressure) then null else barometric_pressure end) as "Max",
  first(barometric_pressure order by t, source_file, line_no) filter (where t is not null) as "First",
  first(barometric_pressure order by t desc, source_file, line_no) filter (where t is not null) as "Last" from p group by station_name, d
union all
select station_name, d as "Date", 'solar_radiation' as measure, min(case when isnan(solar_radiation) then null else solar_radiation end) as "Min", max(case when isnan(solar_radiation) then null else solar_radiation end) as "Max",
  first(solar_radiation order by t, source_file, line_no) filter (where t is not null) as "First",
  first(solar_radiation order by t desc, source_file, line_no) filter (where t is not null) as "Last" from p group by station_name, d
union all
select station_name, d as "Date", 'heading' as measure, min(case when isnan(heading) then null else heading end) as "Min", max(case when isnan(heading) then null else heading end) as "Max",
  first(heading order by t, source_file, line_no) filter (where t is not null) as "First",
  first(heading order by t desc, source_file, line_no) filter (where t is not null) as "Last" from p group by station_name, d
union all
select station_name, d as "Date", 'battery_life' as measure, min(case when isnan(battery_life) then null else battery_life end) as "Min", max(case when isnan(battery_life) then null else battery_life end) as "Max",
  first(battery_life order by t, source_file, line_no) filter (where t is not null) as "First",
  first(battery_life order by t desc, source_file, line_no) filter (where t is not null) as "Last" from p group by station_name, d
