-- Each reading with a speed, marked at or above the limit.
select distinct on (seq) seq, device_id, speed_kmph, speed_kmph >= 100 as breach from readings
where speed_kmph is not null
