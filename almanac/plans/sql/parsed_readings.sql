-- The default preparation stage's rows.
select station_name, air_temperature, split_part(measurement_timestamp, ' ', 1) as "Date",
  case when strpos(measurement_timestamp, ' ') > 0 then substr(measurement_timestamp, strpos(measurement_timestamp, ' ') + 1) end as time_12h,
  case when regexp_full_match(right(measurement_id, 4), '[0-9]{4}') then cast(right(measurement_id, 4) as bigint) end as time_24h
from readings
