-- Per UTC day, topic and device: decoded alerts and the highest speed reported.
with f as (select distinct on (topic, "partition", "offset") topic, "timestamp",
                  try_cast(decode(value) as json) as j
           from alert_feed),
ok as (select * from f
       where j is not null and json_type(j) = 'OBJECT'
         and len(list_filter(json_keys(j), lambda k: k not in ('deviceId', 'message'))) = 0
         and not coalesce(json_type(j, '$.deviceId') in ('OBJECT', 'ARRAY'), false)
         and not coalesce(json_type(j, '$.message') in ('OBJECT', 'ARRAY'), false))
select cast(timezone('UTC', "timestamp") as date) as day, topic,
       json_extract_string(j, '$.deviceId') as device_id, count(*) as alerts,
       max(try_cast(regexp_extract(json_extract_string(j, '$.message'), '^OVERSPEEDING at (.*?)kmph!', 1) as double)) as max_speed
from ok group by all
