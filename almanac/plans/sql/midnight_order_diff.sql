-- Station-days whose first or last value differs between ID and clock order.
with p as (
  select *, split_part(measurement_timestamp, ' ', 1) as d,
    case when regexp_full_match(right(measurement_id, 4), '[0-9]{4}') then cast(right(measurement_id, 4) as bigint) end as ti,
    case when regexp_full_match(measurement_timestamp, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)')
      then try_strptime(measurement_timestamp, '%m/%d/%Y %I:%M:%S %p') end as c
  from readings),
q as (select *, extract(hour from c) * 3600 + extract(minute from c) * 60 + extract(second from c) as tc from p),
s as (
  select station_name, d as "Date",
    first(air_temperature order by ti, source_file, line_no) filter (where ti is not null) as id_first,
    first(air_temperature order by ti desc, source_file, line_no) filter (where ti is not null) as id_last,
    first(air_temperature order by tc, source_file, line_no) filter (where tc is not null) as clock_first,
    first(air_temperature order by tc desc, source_file, line_no) filter (where tc is not null) as clock_last
  from q group by 1, 2)
select * from s where id_first is distinct from clock_first or id_last is distinct from clock_last
