-- The cooldown as a fold over each device's over-limit windows.
with recursive r as (select distinct on (seq) seq, device_id, speed_kmph, event_ms, epoch_us(arrival_ts) // 1000 as arrival_ms from readings where device_id is not null and speed_kmph is not null and event_ms is not null and epoch_us(arrival_ts) // 1000 - event_ms <= 60000 and speed_kmph > 0),
c as (select device_id, ws, greatest(max(event_ms), 0) as latest, avg(speed_kmph) as mean
      from (select *, (arrival_ms // 5000 - k) * 5000 as ws from (select *, unnest([0, 1]) as k from r))
      group by device_id, ws having avg(speed_kmph) > 100),
n as (select *, row_number() over (partition by device_id order by ws) as rn from c),
fold as (
  select device_id, rn, ws, latest, true as emitted, latest as last from n where rn = 1
  union all
  select n.device_id, n.rn, n.ws, n.latest, n.latest - fold.last >= 60000,
         case when n.latest - fold.last >= 60000 then n.latest else fold.last end
  from fold join n on n.device_id = fold.device_id and n.rn = fold.rn + 1)
select device_id, to_timestamp((ws) // 1000) as window_start, latest as latest_event_ms, emitted from fold
