-- Station-days whose summary is new or changes when late readings join.
with u as (
  select station_name, measurement_timestamp, measurement_id, air_temperature, 0 as o, source_file as f, line_no as l from readings
  union all
  select station_name, measurement_timestamp, measurement_id, air_temperature, 1, null, arrival_no from late_readings),
p as (select *, split_part(measurement_timestamp, ' ', 1) as d, case when regexp_full_match(right(measurement_id, 4), '[0-9]{4}') then cast(right(measurement_id, 4) as bigint) end as t, case when isnan(air_temperature) then null else air_temperature end as vv from u),
new as (select station_name, d, min(vv) as mn, max(vv) as mx,
  first(air_temperature order by t, o, f, l) filter (where t is not null) as fi,
  first(air_temperature order by t desc, o, f, l) filter (where t is not null) as la from p group by 1, 2),
old as (select station_name, d, min(vv) as mn, max(vv) as mx,
  first(air_temperature order by t, f, l) filter (where t is not null) as fi,
  first(air_temperature order by t desc, f, l) filter (where t is not null) as la from p where o = 0 group by 1, 2)
select n.station_name, n.d as "Date", case when o.d is null and o.station_name is null and not exists (select 1 from old x where x.station_name is not distinct from n.station_name and x.d is not distinct from n.d) then 'new' else 'changed' end as change,
  o.mn as old_min, o.mx as old_max, o.fi as old_first, o.la as old_last, n.mn as new_min, n.mx as new_max, n.fi as new_first, n.la as new_last
from new n left join old o on o.station_name is not distinct from n.station_name and o.d is not distinct from n.d
where o.d is null and o.station_name is null and not exists (select 1 from old x where x.station_name is not distinct from n.station_name and x.d is not distinct from n.d)
   or o.mn is distinct from n.mn or o.mx is distinct from n.mx or o.fi is distinct from n.fi or o.la is distinct from n.la
