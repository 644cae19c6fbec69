-- Daily summary of maximum_wind_speed, columns suffixed gust.
with p as (select *, split_part(measurement_timestamp, ' ', 1) as d, case when regexp_full_match(right(measurement_id, 4), '[0-9]{4}') then cast(right(measurement_id, 4) as bigint) end as t, case when isnan(maximum_wind_speed) then null else maximum_wind_speed end as vv from readings)
select station_name, d as "Date", min(vv) as min_gust, max(vv) as max_gust,
  first(maximum_wind_speed order by t, source_file, line_no) filter (where t is not null) as first_gust,
  first(maximum_wind_speed order by t desc, source_file, line_no) filter (where t is not null) as last_gust
from p group by station_name, d
