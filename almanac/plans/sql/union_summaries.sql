-- Main-load and late summaries appended, tagged by source.
with r as (select *, split_part(measurement_timestamp, ' ', 1) as d, case when regexp_full_match(right(measurement_id, 4), '[0-9]{4}') then cast(right(measurement_id, 4) as bigint) end as t, case when isnan(air_temperature) then null else air_temperature end as vv from readings),
l as (select *, split_part(measurement_timestamp, ' ', 1) as d, case when regexp_full_match(right(measurement_id, 4), '[0-9]{4}') then cast(right(measurement_id, 4) as bigint) end as t, case when isnan(air_temperature) then null else air_temperature end as vv from late_readings)
select station_name, d as "Date", min(vv) as min_temp, max(vv) as max_temp,
  first(air_temperature order by t, source_file, line_no) filter (where t is not null) as first_temp,
  first(air_temperature order by t desc, source_file, line_no) filter (where t is not null) as last_temp, 'readings' as source
from r group by station_name, d
union all
select station_name, d, min(vv), max(vv),
  first(air_temperature order by t, arrival_no) filter (where t is not null),
  first(air_temperature order by t desc, arrival_no) filter (where t is not null), 'late_readings'
from l group by station_name, d
