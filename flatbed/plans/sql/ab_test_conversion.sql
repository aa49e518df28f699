WITH events AS (
    SELECT user_id, action, active_ab_tests AS tests,
           CASE WHEN keen.timestamp >= '0001' AND regexp_full_match(
                    keen.timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
                THEN TRY_CAST(keen.timestamp[:19] AS TIMESTAMP) END AS time
    FROM analytics_events WHERE user_id IS NOT NULL AND time IS NOT NULL),
exposures AS (
    SELECT user_id, time, 'headline' AS test_name, tests.headline AS variant FROM events
    UNION ALL
    SELECT user_id, time, 'paywall', tests.paywall FROM events),
members AS (
    SELECT *, count(DISTINCT variant) OVER (PARTITION BY user_id, test_name) > 1 AS mixed
    FROM exposures
    WHERE variant <> ''
    QUALIFY row_number() OVER (PARTITION BY user_id, test_name ORDER BY time, variant) = 1),
outcomes AS (
    SELECT *, EXISTS (
        FROM events e
        WHERE e.user_id = m.user_id AND e.action.type = 'purchase' AND e.time >= m.time) AS bought
    FROM members m)
SELECT test_name, variant, count(*) AS users, count(*) FILTER (bought) AS converted,
       count(*) FILTER (mixed) AS mixed_users, converted / users AS conversion_rate
FROM outcomes
GROUP BY test_name, variant
