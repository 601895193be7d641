-- The latch resumed from saved state per device.
with r as (select distinct on (seq) seq, device_id, speed_kmph, event_ms, arrival_ts from readings where device_id is not null and speed_kmph is not null),
m as (select *, speed_kmph >= 100 as breach,
             coalesce(lag(speed_kmph >= 100) over (partition by device_id order by seq), false) as prev_breach
      from r),
e as (select *, breach and not prev_breach as edge,
             sum((breach and not prev_breach)::int) over (partition by device_id order by seq) as spell,
             min(case when not breach then seq end) over (partition by device_id) as first_slow
      from m)
select e.seq, e.device_id, e.speed_kmph, e.event_ms, 'OVERSPEEDING at ' || speed_kmph::varchar || 'kmph! You''ve breached the Speed Limit! Please slow down.' as message
from e left join latch_states s on s.device_id = e.device_id
where e.breach and case
  when s.device_id is null then e.edge or e.spell > 1
  when not s.alert_sent then true
  else e.first_slow is not null and e.seq > e.first_slow end
