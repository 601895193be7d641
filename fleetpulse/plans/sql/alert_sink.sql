-- Unkeyed topic values of the latch's alerts.
with r as (select distinct on (seq) seq, device_id, speed_kmph, event_ms, arrival_ts from readings where device_id is not null and speed_kmph is not null),
m as (select *, speed_kmph >= 100 as breach,
             coalesce(lag(speed_kmph >= 100) over (partition by device_id order by seq), false) as prev_breach
      from r),
e as (select *, breach and not prev_breach as edge,
             sum((breach and not prev_breach)::int) over (partition by device_id order by seq) as spell
      from m)
select json_object('deviceId', device_id, 'message', 'OVERSPEEDING at ' || speed_kmph::varchar || 'kmph! You''ve breached the Speed Limit! Please slow down.')::varchar as value
from e where breach and (edge or spell > 1)
