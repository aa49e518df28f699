SELECT e.eventId AS eventid, e.articleId AS articleid,
       regexp_extract(e.articleId, 'articles/([0-9]*)/', 1) AS article_id
FROM (SELECT *, unnest(events) AS e FROM reader_envelopes)
