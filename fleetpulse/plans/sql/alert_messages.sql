-- The alert message of each usable reading.
with r as (select distinct on (seq) seq, device_id, speed_kmph, event_ms, arrival_ts from readings where device_id is not null and speed_kmph is not null)
select seq, device_id, 'OVERSPEEDING at ' || speed_kmph::varchar || 'kmph! You''ve breached the Speed Limit! Please slow down.' as message from r
