-- Timestamp text split at its first space.
select source_file, line_no, split_part(measurement_timestamp, ' ', 1) as "Date",
  case when strpos(measurement_timestamp, ' ') > 0 then substr(measurement_timestamp, strpos(measurement_timestamp, ' ') + 1) end as time_12h
from readings
