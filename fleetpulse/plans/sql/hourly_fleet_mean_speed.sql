-- Fresh, moving readings per UTC hour of arrival.
with r as (select distinct on (seq) seq, device_id, speed_kmph, event_ms, epoch_us(arrival_ts) // 1000 as arrival_ms from readings where device_id is not null and speed_kmph is not null and event_ms is not null and epoch_us(arrival_ts) // 1000 - event_ms <= 60000 and speed_kmph > 0)
select to_timestamp((arrival_ms // 3600000 * 3600000) // 1000) as hour, count(*) as readings,
       avg(speed_kmph) as mean_kmph, count(distinct device_id) as devices
from r group by arrival_ms // 3600000
