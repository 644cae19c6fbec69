-- Daily summary with the day ordered by clock time (midnight first).
with p as (
  select *, split_part(measurement_timestamp, ' ', 1) as d,
    case when regexp_full_match(measurement_timestamp, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)')
      then try_strptime(measurement_timestamp, '%m/%d/%Y %I:%M:%S %p') end as c,
    case when isnan(air_temperature) then null else air_temperature end as vv
  from readings),
q as (select *, extract(hour from c) * 3600 + extract(minute from c) * 60 + extract(second from c) as t from p)
select station_name, d as "Date", min(vv) as min_temp, max(vv) as max_temp,
  first(air_temperature order by t, source_file, line_no) filter (where t is not null) as first_temp,
  first(air_temperature order by t desc, source_file, line_no) filter (where t is not null) as last_temp
from q group by station_name, d
