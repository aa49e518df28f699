SELECT e.eventId AS eventid, e.articleId AS articleid,
       regexp_extract(e.articleId, 'previews/(.*)', 1) AS video_id
FROM (SELECT *, unnest(events) AS e FROM reader_envelopes)
