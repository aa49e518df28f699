SELECT event_id, timestamp AS epoch_seconds,
       CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(timestamp * 1000000) END AS timestamp
FROM email_events
