with daily as (
  select station_name, split_part(measurement_timestamp, ' ', 1) as date, min(air_temperature) as low, max(air_temperature) as high
  from readings where air_temperature is not null and not isnan(air_temperature) group by all
),
dated as (
  select *, try_strptime(date, '%m/%d/%Y') as day from daily where regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
)
select station_name, strftime(day, '%Y-%m') as month, count(*) as days, avg(low) as mean_low, avg(high) as mean_high,
       min(low) as lowest, first(date order by low, day) as lowest_date,
       max(high) as highest, first(date order by high desc, day) as highest_date
from dated where day is not null group by 1, 2
