SELECT event_id, feed, user_id,
       coalesce(visitor.device_id, '') AS visitor__device_id,
       coalesce(visitor.geo.country, '') AS visitor__geo__country,
       coalesce(visitor.geo.zone, '') AS visitor__geo__zone,
       coalesce(page.url, '') AS page__url,
       coalesce(page.referrer, '') AS page__referrer,
       coalesce(action.type, '') AS action__type,
       action.value AS action__value,
       coalesce(to_json([coalesce(x, 'null') FOR x IN tags])::VARCHAR, '[]') AS tags,
       coalesce(active_ab_tests.headline, '') AS active_ab_tests__headline,
       coalesce(active_ab_tests.paywall, '') AS active_ab_tests__paywall,
       coalesce(ad.request_id, '') AS ad__request_id,
       coalesce(ad.slot, '') AS ad__slot,
       ad.price AS ad__price,
       coalesce(to_json([coalesce(to_json(x)::VARCHAR, 'null') FOR x IN ad.sizes])::VARCHAR,
                '[]') AS ad__sizes,
       coalesce(to_json([
           CASE WHEN x IS NULL THEN 'null' ELSE json_merge_patch('{}', to_json(x))::VARCHAR END
           FOR x IN ad.bids])::VARCHAR, '[]') AS ad__bids,
       coalesce(video.id, '') AS video__id,
       video.autoplay AS video__autoplay,
       CASE WHEN keen.timestamp >= '0001' AND regexp_full_match(
                keen.timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
            THEN TRY_CAST(keen.timestamp[:19] AS TIMESTAMP) END AS timestamp
FROM analytics_events
