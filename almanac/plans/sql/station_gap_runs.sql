with ids as (
  select left(measurement_id, length(measurement_id) - 12) as station_id,
         try_strptime(left(right(measurement_id, 12), 8), '%Y%m%d') as day,
         try_cast(left(right(measurement_id, 4), 2) as int) as hour
  from readings
  where length(measurement_id) >= 12 and regexp_full_match(left(right(measurement_id, 12), 8), '[0-9]{8}')
),
spans as (select station_id, min(day) as opens, max(day) as closes from ids where day is not null group by station_id),
hours as (
  select station_id, unnest(generate_series(opens, closes + interval 23 hour, interval 1 hour)) as opens_at from spans
),
covered as (select distinct station_id, day + to_hours(hour % 24) as opens_at from ids where day is not null and hour between 1 and 24),
missing as (select station_id, opens_at from hours anti join covered using (station_id, opens_at)),
runs as (select *, opens_at - to_hours(row_number() over (partition by station_id order by opens_at)) as run from missing)
select station_id, min(opens_at) as gap_start, max(opens_at) + interval 1 hour as gap_end, count(*) as hours
from runs group by station_id, run
