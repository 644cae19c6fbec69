-- Daily summary over rows of complete station-days.
with k as (select case when length(measurement_id) >= 4 then left(measurement_id, length(measurement_id) - 4) end as day_key from readings group by 1 having day_key is not null and count(*) = 24),
p as (select *, split_part(measurement_timestamp, ' ', 1) as d, case when regexp_full_match(right(measurement_id, 4), '[0-9]{4}') then cast(right(measurement_id, 4) as bigint) end as t, case when isnan(air_temperature) then null else air_temperature end as vv from readings where case when length(measurement_id) >= 4 then left(measurement_id, length(measurement_id) - 4) end in (select day_key from k))
select station_name, d as "Date", min(vv) as min_temp, max(vv) as max_temp,
  first(air_temperature order by t, source_file, line_no) filter (where t is not null) as first_temp,
  first(air_temperature order by t desc, source_file, line_no) filter (where t is not null) as last_temp
from p group by station_name, d
