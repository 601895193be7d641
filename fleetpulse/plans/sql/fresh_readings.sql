-- Readings that arrived at most 60 s after their event time.
select distinct on (seq) seq, device_id, speed_kmph, event_ms, arrival_ts from readings
where event_ms is not null and epoch_us(arrival_ts) // 1000 - event_ms <= 60000
