WITH events AS (
    SELECT feed, ad.request_id AS request_id, ad.slot AS slot, ad.price AS price,
           CASE WHEN keen.timestamp >= '0001' AND regexp_full_match(
                    keen.timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
                THEN TRY_CAST(keen.timestamp[:19] AS TIMESTAMP) END AS time
    FROM analytics_events WHERE ad.request_id <> '')
SELECT request_id, r.time AS requested_at, i.time AS shown_at,
       date_sub('second', r.time, i.time) AS delay_seconds, coalesce(r.slot, '') AS slot, i.price
FROM events r JOIN events i USING (request_id)
WHERE r.feed = 'ad_requests' AND i.feed = 'ads' AND delay_seconds BETWEEN 0 AND 600
