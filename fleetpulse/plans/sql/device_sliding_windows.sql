-- Each device's fresh, moving readings per 10 s window sliding by 5 s.
with r as (select distinct on (seq) seq, device_id, speed_kmph, event_ms, epoch_us(arrival_ts) // 1000 as arrival_ms from readings where device_id is not null and speed_kmph is not null and event_ms is not null and epoch_us(arrival_ts) // 1000 - event_ms <= 60000 and speed_kmph > 0),
w as (select device_id, (arrival_ms // 5000 - k) * 5000 as ws from (select device_id, arrival_ms, unnest([0, 1]) as k from r))
select device_id, to_timestamp((ws) // 1000) as window_start, to_timestamp((ws + 10000) // 1000) as window_end,
       count(*) as readings
from w group by device_id, ws
