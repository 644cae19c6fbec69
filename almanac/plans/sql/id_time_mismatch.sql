-- Readings whose ID date or time disagrees with the clock timestamp.
with p as (
  select *, case when regexp_full_match(measurement_timestamp, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)')
      then try_strptime(measurement_timestamp, '%m/%d/%Y %I:%M:%S %p') end as c,
    case when regexp_full_match(right(measurement_id, 4), '[0-9]{4}') then cast(right(measurement_id, 4) as bigint) end as id_time,
    case when length(measurement_id) >= 12 and regexp_full_match(substr(measurement_id, length(measurement_id) - 11, 8), '[0-9]{8}')
      then substr(measurement_id, length(measurement_id) - 11, 8) end as id_date
  from readings),
q as (select *, (case when extract(hour from c) = 0 then 24 else extract(hour from c) end) * 100 + extract(minute from c) as clock_time,
  strftime(c, '%Y%m%d') as clock_date from p where c is not null and id_time is not null and id_date is not null)
select source_file, line_no, measurement_timestamp, measurement_id, clock_time::bigint as clock_time, id_time
from q where id_time <> clock_time or id_date <> clock_date
