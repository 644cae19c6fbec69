-- The ten station-days with the widest air temperature range (NaN and null skipped); ties by date text, then station.
with p as (select station_name, split_part(measurement_timestamp, ' ', 1) as d, case when isnan(air_temperature) then null else air_temperature end as vv from readings),
s as (select station_name, d as "Date", min(vv) as min_temp, max(vv) as max_temp from p group by station_name, d)
select station_name, "Date", min_temp, max_temp, max_temp - min_temp as range_temp
from s
where max_temp - min_temp is not null
order by range_temp desc, "Date" asc nulls first, station_name asc nulls first
limit 10
