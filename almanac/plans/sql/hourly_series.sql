with timed as (
  select left(measurement_id, length(measurement_id) - 12) as station_id, air_temperature,
         date_trunc('hour', try_strptime(measurement_timestamp, '%m/%d/%Y %I:%M:%S %p')) as hour
  from readings
  where length(measurement_id) > 12 and not isnan(air_temperature)
    and regexp_full_match(measurement_timestamp, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d (AM|PM)')
),
means as (select station_id, hour, count(*) as readings, avg(air_temperature) as mean from timed where hour is not null group by all),
spans as (select station_id, min(hour) as opens, max(hour) as closes from means group by station_id),
hours as (select station_id, unnest(generate_series(opens, closes, interval 1 hour)) as hour from spans),
around as (
  select station_id, hour, readings, mean,
         last_value(case when mean is not null then {'at': hour, 'mean': mean} end ignore nulls) over past as past,
         first_value(case when mean is not null then {'at': hour, 'mean': mean} end ignore nulls) over future as future
  from hours left join means using (station_id, hour)
  window past as (partition by station_id order by hour rows between unbounded preceding and current row),
         future as (partition by station_id order by hour rows between current row and unbounded following)
)
select station_id, hour, coalesce(readings, 0) as readings,
       coalesce(mean, past.mean + (future.mean - past.mean) * date_diff('hour', past.at, hour) / date_diff('hour', past.at, future.at)) as air_temperature,
       case when mean is null then date_diff('hour', past.at, future.at) - 1 else 0 end as gap_hours
from around
