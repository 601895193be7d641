-- Readings with repaired device ids and clocks, without sensor faults.
with once as (select distinct on (seq) * from readings),
fixed as (
    select seq, speed_kmph, arrival_ts, device_id as old_id, event_ms as old_ms,
        translate(trim(device_id, e' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as device_id,
        case when event_ms >= 100000000 and event_ms < 100000000000 then event_ms * 1000 else event_ms end as event_ms
    from once)
select seq, device_id, speed_kmph, event_ms, arrival_ts,
    device_id is distinct from old_id or event_ms is distinct from old_ms as repaired
from fixed where device_id != '' and speed_kmph between 0 and 250
