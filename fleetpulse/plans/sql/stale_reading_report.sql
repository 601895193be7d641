-- Per device: readings with an event time, stale and future ones, largest age.
with r as (select distinct on (seq) seq, device_id, speed_kmph, event_ms, arrival_ts from readings where device_id is not null and speed_kmph is not null and event_ms is not null)
select device_id, count(*) as readings,
       count(*) filter (where epoch_us(arrival_ts) // 1000 - event_ms > 60000) as stale,
       count(*) filter (where epoch_us(arrival_ts) // 1000 - event_ms < 0) as future,
       max(epoch_us(arrival_ts) // 1000 - event_ms) as max_age_ms
from r group by device_id
