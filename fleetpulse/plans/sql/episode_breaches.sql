-- One alert per spell: breaches whose previous reading is not a breach.
with r as (select distinct on (seq) seq, device_id, speed_kmph, event_ms, arrival_ts from readings where device_id is not null and speed_kmph is not null)
select seq, device_id, speed_kmph, event_ms, 'OVERSPEEDING at ' || speed_kmph::varchar || 'kmph! You''ve breached the Speed Limit! Please slow down.' as message from r
qualify speed_kmph >= 100
    and not coalesce(lag(speed_kmph >= 100) over (partition by device_id order by seq), false)
