-- Lowest and highest air temperature per station-day, NaN and null skipped.
with p as (select *, split_part(measurement_timestamp, ' ', 1) as d, case when regexp_full_match(right(measurement_id, 4), '[0-9]{4}') then cast(right(measurement_id, 4) as bigint) end as t, case when isnan(air_temperature) then null else air_temperature end as vv from readings)
select station_name, d as "Date", min(vv) as min_temp, max(vv) as max_temp from p group by station_name, d
