WITH views AS (
    SELECT regexp_extract(e.articleId, 'previews/([^?]*)', 1) AS video_id, user_id, true AS in_app
    FROM (SELECT *, unnest(events) AS e FROM reader_envelopes)
    UNION ALL
    SELECT video.id, user_id, false FROM analytics_events WHERE feed = 'video_page_impressions')
SELECT video_id, count(*) FILTER (in_app) AS previews, count(*) FILTER (NOT in_app) AS impressions,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (in_app) + count(DISTINCT user_id) FILTER (NOT in_app) - users
           AS users_in_both
FROM views
WHERE video_id <> ''
GROUP BY video_id
