-- Time and distance driven per device and day, and how much of both was above the limit.
with fixed as (
    select translate(trim(device_id, e' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as device_id,
        case when event_ms >= 100000000 and event_ms < 100000000000 then event_ms * 1000 else event_ms end as event_ms,
        speed_kmph
    from readings),
fastest as (
    select device_id, event_ms, max(speed_kmph) as kmph from fixed
    where device_id != '' and speed_kmph between 0 and 250 and event_ms is not null
    group by all),
held as (
    select device_id, event_ms, kmph,
        lead(event_ms) over (partition by device_id order by event_ms) - event_ms as span
    from fastest),
timed as (
    select device_id, make_date((event_ms // 86400000)::int) as day, kmph,
        case when span <= 300000 then span else 0 end as ms
    from held)
select device_id, day,
    sum(case when kmph > 0 then ms else 0 end)::bigint as driven_ms,
    sum(case when kmph >= 100 then ms else 0 end)::bigint as speeding_ms,
    sum(kmph * ms)::bigint / 3600000.0::double as distance_km,
    sum(case when kmph >= 100 then kmph * ms else 0 end)::bigint / 3600000.0::double as speeding_km
from timed group by all
