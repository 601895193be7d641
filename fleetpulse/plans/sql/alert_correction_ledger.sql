-- Instant alerts of the readings as stored and as repaired, and which of them differ.
with once as (select distinct on (seq) * from readings),
runs as (
    select 1 as run, seq, device_id, speed_kmph, arrival_ts from once
    where device_id is not null and speed_kmph is not null
    union all
    select 2, seq, translate(trim(device_id, e' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as id,
        speed_kmph, arrival_ts from once
    where id != '' and speed_kmph between 0 and 250),
b as (
    select *, min(case when speed_kmph >= 100 then seq end) over (partition by run, device_id) as first_breach from runs),
l as (
    select *, min(case when speed_kmph < 100 and seq > first_breach then seq end) over (partition by run, device_id) as recovery
    from b),
alerts as (select * from l where speed_kmph >= 100 and (seq = first_breach or seq > recovery))
select seq, device_id, make_date((epoch_us(any_value(arrival_ts)) // 86400000000)::int) as day,
    'OVERSPEEDING at ' || any_value(speed_kmph)::varchar || 'kmph! You''ve breached the Speed Limit! Please slow down.' as message,
    case when count(*) = 2 then 'kept' when min(run) = 2 then 'added' else 'withdrawn' end as status
from alerts group by seq, device_id
