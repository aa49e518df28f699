WITH messages AS (
    SELECT min(campaign) AS campaign, list(lower(event)) AS events
    FROM email_events WHERE message_id IS NOT NULL GROUP BY message_id)
SELECT campaign, count(*) AS messages,
       count(*) FILTER (list_contains(events, 'delivered')) AS delivered,
       count(*) FILTER (list_contains(events, 'bounce')) AS bounced,
       count(*) FILTER (list_contains(events, 'open')) AS opened,
       count(*) FILTER (list_contains(events, 'click')) AS clicked,
       count(*) FILTER (list_has_all(events, ['delivered', 'open'])) / nullif(delivered, 0)
           AS open_rate
FROM messages
GROUP BY campaign
