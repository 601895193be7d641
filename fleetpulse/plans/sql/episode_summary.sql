-- Speeding spells: maximal runs of consecutive breaches per device.
with r as (select distinct on (seq) seq, device_id, speed_kmph, event_ms, arrival_ts from readings where device_id is not null and speed_kmph is not null),
m as (select *, speed_kmph >= 100 as breach,
             coalesce(lag(speed_kmph >= 100) over (partition by device_id order by seq), false) as prev_breach
      from r),
e as (select *, sum((breach and not prev_breach)::int) over (partition by device_id order by seq) as spell from m)
select device_id, min(seq) as start_seq, max(seq) as end_seq, count(*) as readings,
       max(speed_kmph) as max_speed_kmph, arg_min_null(event_ms, seq) as start_event_ms, arg_max_null(event_ms, seq) as end_event_ms
from e where breach group by device_id, spell
