-- Per device: readings, breaches, alerts of both latch modes and top speed.
with r as (select distinct on (seq) seq, device_id, speed_kmph, event_ms, arrival_ts from readings where device_id is not null and speed_kmph is not null),
m as (select *, speed_kmph >= 100 as breach,
             coalesce(lag(speed_kmph >= 100) over (partition by device_id order by seq), false) as prev_breach
      from r),
e as (select *, breach and not prev_breach as edge,
             sum((breach and not prev_breach)::int) over (partition by device_id order by seq) as spell from m)
select device_id, count(*) as readings, count(*) filter (where breach) as breaches,
       count(*) filter (where breach and (edge or spell > 1)) as latched_alerts,
       count(*) filter (where edge) as episode_alerts, max(speed_kmph) as max_speed_kmph
from e group by device_id
