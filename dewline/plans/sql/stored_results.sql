-- The serving table under the changelog's key and field names.
SELECT sensor_id || '|' || window_start AS changelog_key, * RENAME (event_count AS count) FROM aggregate_store
