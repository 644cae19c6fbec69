-- Per station and ID hour: reading count, and mean, min and max air temperature without NaN.
with v as (
    select station_name,
           case when regexp_full_match(right(measurement_id, 4), '[0-9]{4}') then cast(right(measurement_id, 4) as integer) // 100 end as hour,
           case when not isnan(air_temperature) then air_temperature end as t
    from readings
)
select station_name, hour, count(*) as n_readings, avg(t) as mean_temp, min(t) as min_temp, max(t) as max_temp
from v
group by station_name, hour
