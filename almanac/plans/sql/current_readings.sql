with last as (
  select * exclude (arrival_no, arrived_at) from late_readings
  qualify station_name is null or measurement_timestamp is null
    or row_number() over (partition by station_name, measurement_timestamp order by arrival_no desc) = 1
)
select * exclude (source_file, line_no), 'main' as origin from readings r
where not exists (from last l where l.station_name = r.station_name and l.measurement_timestamp = r.measurement_timestamp)
union by name
select *, case when exists (from readings r where l.station_name = r.station_name and l.measurement_timestamp = r.measurement_timestamp)
  then 'correction' else 'addition' end as origin
from last l
