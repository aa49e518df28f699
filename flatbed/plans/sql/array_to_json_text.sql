SELECT event_id,
       coalesce(to_json([coalesce(x, 'null') FOR x IN tags])::VARCHAR, '[]') AS tags,
       coalesce(to_json([coalesce(to_json(x)::VARCHAR, 'null') FOR x IN ad.sizes])::VARCHAR,
                '[]') AS ad__sizes,
       coalesce(to_json([
           CASE WHEN x IS NULL THEN 'null' ELSE json_merge_patch('{}', to_json(x))::VARCHAR END
           FOR x IN ad.bids])::VARCHAR, '[]') AS ad__bids
FROM analytics_events
