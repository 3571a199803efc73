-- uses: bus_monitor_callbacks
-- The monitor's changes, identified by their message.
SELECT *, message_id AS event_id FROM bus_monitor_callbacks
