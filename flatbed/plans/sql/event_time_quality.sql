WITH events AS (
    SELECT feed, keen.timestamp IS NULL AS missing,
           CASE WHEN keen.timestamp >= '0001' AND regexp_full_match(
                    keen.timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
                THEN TRY_CAST(keen.timestamp[:19] AS TIMESTAMP) END AS time
    FROM analytics_events
    UNION ALL
    SELECT 'an', e.openedAt IS NULL,
           CASE WHEN e.openedAt >= '0001' AND regexp_full_match(
                    e.openedAt, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
                THEN TRY_CAST(e.openedAt[:19] AS TIMESTAMP) END
    FROM (SELECT *, unnest(events) AS e FROM reader_envelopes) WHERE e IS NOT NULL
    UNION ALL
    SELECT 'sendgrid', timestamp IS NULL,
           CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(timestamp * 1000000) END
    FROM email_events)
SELECT feed,
       CASE WHEN missing THEN 'missing' WHEN time IS NULL THEN 'unusable' ELSE 'parsed' END
           AS outcome,
       count(*) AS events, min(time) AS first_time, max(time) AS last_time
FROM events
GROUP BY ALL
