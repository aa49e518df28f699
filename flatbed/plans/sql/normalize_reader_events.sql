SELECT envelope_id, user_id, sent_at, device.deviceId AS deviceid, device.platform AS platform,
       device.app.appVersion AS appversion, e.eventId AS eventid, e.articleId AS articleid,
       e.openedAt AS openedat, e.activeSeconds AS activeseconds,
       coalesce(to_json([coalesce(x, 'null') FOR x IN e.meta.authors])::VARCHAR, '[]')
           AS authors,
       coalesce(to_json([coalesce(x, 'null') FOR x IN e.meta.sections])::VARCHAR, '[]')
           AS sections,
       e.scrollMarks AS scrollmarks,
       regexp_extract(e.articleId, 'articles/([0-9]*)/', 1) AS article_id,
       regexp_extract(e.articleId, 'previews/(.*)', 1) AS video_id,
       CASE WHEN e.openedAt >= '0001' AND regexp_full_match(
                e.openedAt, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
            THEN TRY_CAST(e.openedAt[:19] AS TIMESTAMP) END AS timestamp
FROM (SELECT *, unnest(events) AS e FROM reader_envelopes)
