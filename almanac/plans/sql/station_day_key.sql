-- The ID without its last four characters.
select source_file, line_no, case when length(measurement_id) >= 4 then left(measurement_id, length(measurement_id) - 4) end as day_key
from readings
