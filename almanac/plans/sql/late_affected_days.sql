-- Station-days late readings touch, split into new and repeated times.
with l as (
  select l.station_name, split_part(l.measurement_timestamp, ' ', 1) as d,
    exists (select 1 from readings r where r.station_name = l.station_name and r.measurement_id = l.measurement_id) as rep
  from late_readings l),
m as (select distinct station_name, split_part(measurement_timestamp, ' ', 1) as d from readings)
select station_name, d as "Date", count(*) as late_rows, count(*) filter (where not rep) as new_times,
  count(*) filter (where rep) as repeated_times,
  exists (select 1 from m where m.station_name is not distinct from l.station_name and m.d is not distinct from l.d) as in_main
from l group by station_name, d
