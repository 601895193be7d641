-- A trip starts where a device's event time is more than five minutes after the one before.
with r as (select distinct on (seq) seq, device_id, speed_kmph, event_ms from readings
           where device_id is not null and speed_kmph is not null and event_ms is not null),
m as (select *, coalesce(event_ms - lag(event_ms) over w > 300000, true)::int as starts from r
      window w as (partition by device_id order by event_ms, seq)),
t as (select *, sum(starts) over (partition by device_id order by event_ms, seq) as trip from m)
select device_id, min(event_ms) as start_ms, max(event_ms) as end_ms, count(*) as readings,
       count(*) filter (speed_kmph >= 100) as breaches, avg(speed_kmph) as mean_kmph, max(speed_kmph) as max_kmph
from t group by device_id, trip
