-- One row per log position of the alert topics.
select distinct on (topic, "partition", "offset") * from alert_feed
