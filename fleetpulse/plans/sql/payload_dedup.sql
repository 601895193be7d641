-- One row per log position of the raw speed topic.
select distinct on (topic, "partition", "offset") * from speed_payloads
