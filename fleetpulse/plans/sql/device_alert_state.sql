-- Per device that ever breached: first breach and whether it is still muted.
with r as (select distinct on (seq) seq, device_id, speed_kmph, event_ms, arrival_ts from readings where device_id is not null and speed_kmph is not null),
f as (select device_id, arg_min(seq, seq) as f_seq, arg_min_null(event_ms, seq) as first_breach_ms,
             arg_min(speed_kmph, seq) as first_speed
      from r where speed_kmph >= 100 group by device_id)
select f.device_id, f.first_breach_ms, [f.first_speed] as speed_values,
       not exists (select 1 from r where r.device_id = f.device_id and r.speed_kmph < 100 and r.seq > f.f_seq) as alert_sent
from f
