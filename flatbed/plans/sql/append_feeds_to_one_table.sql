SELECT user_id,
       CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(timestamp * 1000000) END AS timestamp,
       event_id, event,
       coalesce(to_json([coalesce(x::VARCHAR, 'null') FOR x IN list_ids])::VARCHAR, '[]')
           AS list_ids
FROM email_events
UNION ALL BY NAME
SELECT user_id,
       CASE WHEN e.openedAt >= '0001' AND regexp_full_match(
                e.openedAt, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
            THEN TRY_CAST(e.openedAt[:19] AS TIMESTAMP) END AS timestamp,
       e.eventId AS eventid,
       regexp_extract(e.articleId, 'articles/([0-9]*)/', 1) AS article_id,
       coalesce(to_json([coalesce(x, 'null') FOR x IN e.meta.authors])::VARCHAR, '[]')
           AS authors
FROM (SELECT *, unnest(events) AS e FROM reader_envelopes)
UNION ALL BY NAME
SELECT user_id,
       CASE WHEN keen.timestamp >= '0001' AND regexp_full_match(
                keen.timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
            THEN TRY_CAST(keen.timestamp[:19] AS TIMESTAMP) END AS timestamp,
       event_id, feed, coalesce(action.type, '') AS action__type, action.value AS action__value
FROM analytics_events
