with placed as (
  select lower(trim(station_name)) as station, radians(latitude) as lat, radians(longitude) as lon
  from station_sites
  qualify row_number() over (partition by lower(trim(station_name)) order by site_id desc) = 1
),
near as (
  select a.station, b.station as neighbour
  from placed a join placed b on a.station <> b.station
  where 2 * 6371 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) <= 10
),
reported as (
  select lower(trim(station_name)) as neighbour, median(air_temperature) as value,
         date_trunc('hour', try_strptime(measurement_timestamp, '%m/%d/%Y %I:%M:%S %p')) as hour
  from readings
  where not isnan(air_temperature) and regexp_full_match(measurement_timestamp, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d (AM|PM)')
  group by all
),
expected as (
  select station, hour, count(*) as neighbours, median(value) as expected
  from near join reported using (neighbour) where hour is not null group by station, hour
),
exported as (
  select *, case when regexp_full_match(measurement_timestamp, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d (AM|PM)')
    then date_trunc('hour', try_strptime(measurement_timestamp, '%m/%d/%Y %I:%M:%S %p')) end as hour
  from logger_readings
)
select source_file, line_no, station_name, measurement_timestamp, air_temperature,
       coalesce(neighbours, 0) as neighbours, expected, air_temperature - expected as difference
from exported left join expected on lower(trim(station_name)) = station and exported.hour = expected.hour
