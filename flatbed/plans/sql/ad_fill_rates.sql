WITH requests AS (
    SELECT ad.request_id AS id,
           min(CASE WHEN keen.timestamp >= '0001' AND regexp_full_match(
                        keen.timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
                    THEN TRY_CAST(keen.timestamp[:19] AS TIMESTAMP) END)::DATE AS day,
           coalesce(min(ad.slot), '') AS slot
    FROM analytics_events WHERE feed = 'ad_requests' AND ad.request_id <> '' GROUP BY id),
shown AS (
    SELECT ad.request_id AS id, max(ad.price) AS price
    FROM analytics_events WHERE feed = 'ads' GROUP BY id)
SELECT day, slot, count(*) AS requests, count(shown.id) AS filled,
       count(shown.id) / count(*) AS fill_rate, coalesce(sum(price), 0)::BIGINT AS revenue
FROM requests LEFT JOIN shown ON shown.id = requests.id
GROUP BY day, slot
