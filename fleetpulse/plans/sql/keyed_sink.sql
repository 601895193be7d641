-- Outbound pairs with both key and value, as bytes for the keyed topic.
select 'fleet.alerts.keyed.v2' as topic, encode(key) as key, encode(value) as value
from outbound_records where key is not null and value is not null
