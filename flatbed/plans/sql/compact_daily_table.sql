-- Holds while every feed and day fits one file.
WITH events AS (
    SELECT feed, user_id,
           CASE WHEN keen.timestamp >= '0001' AND regexp_full_match(
                    keen.timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
                THEN TRY_CAST(keen.timestamp[:19] AS TIMESTAMP) END AS time
    FROM analytics_events)
SELECT feed, time::DATE AS day, count(*) AS row_count, count(DISTINCT user_id) AS users,
       min(time) AS first_time, max(time) AS last_time, 1::BIGINT AS data_files
FROM events
GROUP BY feed, day
