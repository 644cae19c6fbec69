-- Keys carried by exactly 24 rows.
select case when length(measurement_id) >= 4 then left(measurement_id, length(measurement_id) - 4) end as day_key, count(*) as n from readings group by 1 having day_key is not null and count(*) = 24
