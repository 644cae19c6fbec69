-- Daily summary of wind_speed, columns suffixed wind_speed.
with p as (select *, split_part(measurement_timestamp, ' ', 1) as d, case when regexp_full_match(right(measurement_id, 4), '[0-9]{4}') then cast(right(measurement_id, 4) as bigint) end as t, case when isnan(wind_speed) then null else wind_speed end as vv from readings)
select station_name, d as "Date", min(vv) as min_wind_speed, max(vv) as max_wind_speed,
  first(wind_speed order by t, source_file, line_no) filter (where t is not null) as first_wind_speed,
  first(wind_speed order by t desc, source_file, line_no) filter (where t is not null) as last_wind_speed
from p group by station_name, d
