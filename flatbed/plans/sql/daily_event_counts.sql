SELECT feed,
       CASE WHEN keen.timestamp >= '0001' AND regexp_full_match(
                keen.timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
            THEN TRY_CAST(keen.timestamp[:19] AS TIMESTAMP) END::DATE AS day,
       coalesce(action.type, '') AS action__type,
       count(*) AS events, count(DISTINCT user_id) AS users, sum(action.value) AS total_value
FROM analytics_events
GROUP BY ALL
