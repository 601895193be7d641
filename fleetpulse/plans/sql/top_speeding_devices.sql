-- The ten devices with the most breaches.
with r as (select distinct on (seq) seq, device_id, speed_kmph, event_ms, arrival_ts from readings where device_id is not null and speed_kmph is not null),
c as (select device_id, count(*) as breaches from r where speed_kmph >= 100 group by device_id)
select (row_number() over (order by breaches desc, device_id))::int as rank, device_id, breaches
from c qualify rank <= 10
