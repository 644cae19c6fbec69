-- 24-hour time of day from the ID's last four characters.
select source_file, line_no,
  case when regexp_full_match(right(measurement_id, 4), '[0-9]{4}') then cast(right(measurement_id, 4) as bigint) end as time_24h
from readings
