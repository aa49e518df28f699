SELECT event_id, user_id, message_id, email, campaign, event,
       CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(timestamp * 1000000) END AS timestamp,
       url,
       coalesce(to_json([coalesce(x::VARCHAR, 'null') FOR x IN list_ids])::VARCHAR, '[]')
           AS list_ids,
       coalesce(to_json([coalesce(x, 'null') FOR x IN category])::VARCHAR, '[]') AS category,
       delivery.reason AS delivery__reason,
       delivery.attempt AS delivery__attempt,
       delivery.tls AS delivery__tls
FROM email_events
