-- Air temperature at each station-day's smallest ID time.
with p as (select *, split_part(measurement_timestamp, ' ', 1) as d, case when regexp_full_match(right(measurement_id, 4), '[0-9]{4}') then cast(right(measurement_id, 4) as bigint) end as t, case when isnan(air_temperature) then null else air_temperature end as vv from readings)
select station_name, d as "Date", first(air_temperature order by t, source_file, line_no) filter (where t is not null) as first_temp
from p group by station_name, d
