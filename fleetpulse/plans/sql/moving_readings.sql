-- Readings with a speed above zero.
select distinct on (seq) seq, device_id, speed_kmph, event_ms, arrival_ts from readings
where speed_kmph > 0
