SELECT envelope_id, user_id, sent_at, device.deviceId AS deviceid, device.platform AS platform,
       device.app.appVersion AS appversion, e.eventId AS eventid, e.articleId AS articleid,
       e.openedAt AS openedat, e.activeSeconds AS activeseconds, e.meta.authors AS authors,
       e.meta.sections AS sections, e.scrollMarks AS scrollmarks
FROM (SELECT *, unnest(events) AS e FROM reader_envelopes)
