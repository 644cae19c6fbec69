with timed as (
  select left(measurement_id, length(measurement_id) - 12) as station_id, interval_rain, maximum_wind_speed,
         try_strptime(measurement_timestamp, '%m/%d/%Y %I:%M:%S %p') as time
  from readings
  where length(measurement_id) > 12 and regexp_full_match(measurement_timestamp, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d (AM|PM)')
),
wet as (select distinct station_id, time, interval_rain from timed where time is not null and interval_rain > 0 and not isnan(interval_rain)),
steps as (
  select *, time - lag(time) over (partition by station_id order by time) > interval 6 hours as parted from wet
),
numbered as (
  select *, coalesce(sum(parted::int) over (partition by station_id order by time), 0) as event from steps
),
events as (
  select station_id, min(time) as event_start, max(time) as event_end, count(*) as wet_readings, sum(interval_rain) as rain_mm
  from numbered group by station_id, event
)
select e.*, (
  select max(t.maximum_wind_speed) from timed t
  where t.station_id = e.station_id and t.time between e.event_start and e.event_end and not isnan(t.maximum_wind_speed)
) as max_gust
from events e
