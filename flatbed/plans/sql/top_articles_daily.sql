WITH articles AS (
    SELECT CASE WHEN e.openedAt >= '0001' AND regexp_full_match(
                    e.openedAt, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
                THEN TRY_CAST(e.openedAt[:19] AS TIMESTAMP) END::DATE AS day,
           regexp_extract(e.articleId, 'articles/([0-9]*)/', 1) AS article_id,
           count(*) AS reads, count(DISTINCT user_id) AS readers,
           coalesce(sum(e.activeSeconds), 0)::BIGINT AS active_seconds
    FROM (SELECT *, unnest(events) AS e FROM reader_envelopes)
    GROUP BY ALL)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY reads DESC, article_id))::INTEGER
           AS read_rank,
       article_id, reads, readers, active_seconds
FROM articles
WHERE day IS NOT NULL AND article_id <> ''
QUALIFY read_rank <= 10
