-- Daily summary over the main load and late readings together.
with u as (
  select station_name, measurement_timestamp, measurement_id, air_temperature, 0 as o, source_file as f, line_no as l from readings
  union all
  select station_name, measurement_timestamp, measurement_id, air_temperature, 1, null, arrival_no from late_readings),
p as (select *, split_part(measurement_timestamp, ' ', 1) as d, case when regexp_full_match(right(measurement_id, 4), '[0-9]{4}') then cast(right(measurement_id, 4) as bigint) end as t, case when isnan(air_temperature) then null else air_temperature end as vv from u)
select station_name, d as "Date", min(vv) as min_temp, max(vv) as max_temp,
  first(air_temperature order by t, o, f, l) filter (where t is not null) as first_temp,
  first(air_temperature order by t desc, o, f, l) filter (where t is not null) as last_temp
from p group by station_name, d
