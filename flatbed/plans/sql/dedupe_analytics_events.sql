WITH events AS (
    SELECT feed, keen.id AS keen_id, event_id, user_id,
           CASE WHEN keen.timestamp >= '0001' AND regexp_full_match(
                    keen.timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
                THEN TRY_CAST(keen.timestamp[:19] AS TIMESTAMP) END AS timestamp,
           coalesce(action.type, '') AS action__type, coalesce(page.url, '') AS page__url,
           keen.created_at AS arrival
    FROM analytics_events)
SELECT * EXCLUDE (arrival), count(*) OVER (PARTITION BY feed, keen_id) AS copies
FROM events
WHERE keen_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY feed, keen_id
    ORDER BY arrival NULLS LAST, event_id NULLS LAST, user_id NULLS LAST, timestamp NULLS LAST,
             action__type, page__url) = 1
UNION ALL
SELECT * EXCLUDE (arrival), 1 FROM events WHERE coalesce(keen_id, '') = ''
