-- Rows of complete station-days.
with k as (select case when length(measurement_id) >= 4 then left(measurement_id, length(measurement_id) - 4) end as day_key from readings group by 1 having day_key is not null and count(*) = 24)
select station_name, measurement_timestamp, measurement_id, air_temperature, source_file, line_no from readings
where case when length(measurement_id) >= 4 then left(measurement_id, length(measurement_id) - 4) end in (select day_key from k)
