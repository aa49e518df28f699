WITH events AS (
    SELECT user_id, true AS on_site,
           CASE WHEN keen.timestamp >= '0001' AND regexp_full_match(
                    keen.timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
                THEN TRY_CAST(keen.timestamp[:19] AS TIMESTAMP) END AS time
    FROM analytics_events
    UNION ALL
    SELECT user_id, false,
           CASE WHEN e.openedAt >= '0001' AND regexp_full_match(
                    e.openedAt, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
                THEN TRY_CAST(e.openedAt[:19] AS TIMESTAMP) END
    FROM (SELECT *, unnest(events) AS e FROM reader_envelopes)),
gaps AS (
    SELECT *, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) AS gap
    FROM events WHERE user_id IS NOT NULL AND time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 1800 SECOND)
                  OVER (PARTITION BY user_id ORDER BY time) AS session_no
    FROM gaps)
SELECT user_id, min(time) AS session_start, max(time) AS session_end,
       count(*) FILTER (on_site) AS site_events, count(*) FILTER (NOT on_site) AS reader_events
FROM numbered
GROUP BY user_id, session_no
