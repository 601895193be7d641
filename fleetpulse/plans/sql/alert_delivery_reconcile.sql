-- Instant alerts recomputed from the readings against those landed on the
-- instant topic, per device, as (device, message) multisets.
with r as (select distinct on (seq) seq, device_id, speed_kmph, event_ms from readings
           where device_id is not null and speed_kmph is not null),
m as (select *, speed_kmph >= 100 as breach,
             coalesce(lag(speed_kmph >= 100) over (partition by device_id order by seq), false) as prev_breach
      from r),
e as (select *, breach and not prev_breach as edge,
             sum((breach and not prev_breach)::int) over (partition by device_id order by seq) as spell
      from m),
expected as (select device_id,
                    'OVERSPEEDING at ' || speed_kmph::varchar || 'kmph! You''ve breached the Speed Limit! Please slow down.' as message,
                    count(*) as n
             from e where breach and (edge or spell > 1) group by all),
f as (select distinct on (topic, "partition", "offset") try_cast(decode(value) as json) as j
      from alert_feed where topic = 'fleet.alerts.instant.v2'),
ok as (select * from f
       where j is not null and json_type(j) = 'OBJECT'
         and len(list_filter(json_keys(j), lambda k: k not in ('deviceId', 'message'))) = 0
         and not coalesce(json_type(j, '$.deviceId') in ('OBJECT', 'ARRAY'), false)
         and not coalesce(json_type(j, '$.message') in ('OBJECT', 'ARRAY'), false)),
landed as (select json_extract_string(j, '$.deviceId') as device_id,
                  json_extract_string(j, '$.message') as message, count(*) as n
           from ok group by all),
pairs as (select coalesce(x.device_id, y.device_id) as device_id, coalesce(x.n, 0) as e, coalesce(y.n, 0) as l
          from expected x full join landed y
            on x.device_id is not distinct from y.device_id and x.message is not distinct from y.message)
select device_id, sum(e)::bigint as expected, sum(l)::bigint as landed,
       sum(greatest(e - l, 0))::bigint as missing, sum(greatest(l - e, 0))::bigint as extra
from pairs group by device_id
