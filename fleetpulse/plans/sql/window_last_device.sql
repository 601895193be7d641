-- The device of the last reading to arrive in each fleet window.
with r as (select distinct on (seq) seq, device_id, speed_kmph, event_ms, epoch_us(arrival_ts) // 1000 as arrival_ms from readings where device_id is not null and speed_kmph is not null and event_ms is not null and epoch_us(arrival_ts) // 1000 - event_ms <= 60000 and speed_kmph > 0),
w as (select *, (arrival_ms // 5000 - k) * 5000 as ws from (select *, unnest([0, 1]) as k from r))
select to_timestamp((ws) // 1000) as window_start, arg_max(device_id, seq) as device_id
from w group by ws
