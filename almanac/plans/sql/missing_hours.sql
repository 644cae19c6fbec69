-- Hours 1..24 that no reading of a station-day key covers.
with keyed as (
    select left(measurement_id, length(measurement_id) - 4) as day_key,
           case when regexp_full_match(right(measurement_id, 4), '[0-9]{4}') then cast(right(measurement_id, 4) as integer) // 100 end as hour
    from readings
    where length(measurement_id) >= 4
),
days as (select distinct day_key from keyed),
expected as (select day_key, unnest(range(1, 25)) as hour from days)
select e.day_key, e.hour
from expected e
where not exists (select 1 from keyed k where k.day_key = e.day_key and k.hour = e.hour)
