-- What each device did in the minute after an instant alert that came in time.
with r as (
    select distinct on (seq) *, epoch_us(arrival_ts) as arrived from readings
    where device_id is not null and speed_kmph is not null),
fresh as (select * from r where event_ms is not null and arrived // 1000 - event_ms <= 60000),
b as (
    select *, min(case when speed_kmph >= 100 then seq end) over (partition by device_id) as first_breach from r),
l as (
    select *, min(case when speed_kmph < 100 and seq > first_breach then seq end) over (partition by device_id) as recovery
    from b),
alerts as (
    select * from l semi join fresh using (seq)
    where speed_kmph >= 100 and (seq = first_breach or seq > recovery))
select a.seq, a.device_id, a.speed_kmph, count(f.seq) as followups, min(f.speed_kmph) as min_kmph,
    min(f.speed_kmph) < 100 as slowed,
    min(case when f.speed_kmph < 100 then f.arrived - a.arrived end) // 1000 as slowed_after_ms
from alerts a left join fresh f
    on f.device_id = a.device_id and f.seq > a.seq and f.arrived <= a.arrived + 60000000
group by all
