-- One row per seq of the readings table.
select distinct on (seq) seq, device_id, speed_kmph, event_ms, arrival_ts from readings
