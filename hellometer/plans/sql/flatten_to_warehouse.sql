SELECT * RENAME (usage_date AS event_date) FROM batch_entries
