WITH events AS (
    SELECT feed,
           CASE WHEN keen.timestamp >= '0001' AND regexp_full_match(
                    keen.timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
                THEN TRY_CAST(keen.timestamp[:23] AS TIMESTAMP) END AS happened_at,
           CASE WHEN keen.created_at >= '0001' AND regexp_full_match(
                    keen.created_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
                THEN TRY_CAST(keen.created_at[:23] AS TIMESTAMP) END AS arrived_at
    FROM analytics_events)
SELECT feed, date_trunc('hour', happened_at) AS hour_start, count(*) AS events,
       count(*) FILTER (arrived_at > happened_at + INTERVAL 1 HOUR) AS late_events
FROM events
WHERE happened_at IS NOT NULL
GROUP BY ALL
