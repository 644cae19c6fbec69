-- Per station: rows, days, and complete, short and overfull days.
with d as (select station_name, split_part(measurement_timestamp, ' ', 1) as d, count(*) as n from readings group by 1, 2)
select station_name, sum(n)::bigint as n_rows, count(*) as n_days, count(*) filter (where n = 24) as complete,
  count(*) filter (where n < 24) as short, count(*) filter (where n > 24) as overfull
from d group by station_name
