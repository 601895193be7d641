-- Offsets that are missing between two neighbouring records of both dumps.
with r as (select distinct on (topic, partition, "offset") topic, partition, "offset" as o, timestamp
           from (select topic, partition, "offset", timestamp, 0 as dump from speed_payloads
                 union all select topic, partition, "offset", timestamp, 1 from speed_payloads_next)
           order by topic, partition, "offset", dump),
m as (select *, lag(o) over w as before, lag(timestamp) over w as before_ts from r
      window w as (partition by topic, partition order by o))
select topic, partition, before + 1 as first_missing, o - 1 as last_missing, o - before - 1 as records,
       before_ts, timestamp as after_ts
from m where o - before > 1
