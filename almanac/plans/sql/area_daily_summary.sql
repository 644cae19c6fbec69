with days as (
  select lower(trim(station_name)) as station, split_part(measurement_timestamp, ' ', 1) as "Date",
         min(air_temperature) filter (not isnan(air_temperature)) as low,
         max(air_temperature) filter (not isnan(air_temperature)) as high
  from readings group by all
),
placed as (
  select lower(trim(station_name)) as station, area
  from station_sites
  qualify row_number() over (partition by lower(trim(station_name)) order by site_id desc) = 1
)
select area, "Date", count(low) as stations, min(low) as min_temp, max(high) as max_temp,
       avg(low) as mean_low, avg(high) as mean_high
from days left join placed using (station)
group by area, "Date"
