WITH events AS (
    SELECT user_id, e.activeSeconds AS seconds,
           list_distinct(e.meta.authors) AS authors, list_distinct(e.meta.sections) AS sections
    FROM (SELECT *, unnest(events) AS e FROM reader_envelopes)
    WHERE e IS NOT NULL),
by_author AS (SELECT *, unnest(if(len(authors) > 0, authors, [NULL])) AS author FROM events),
by_both AS (SELECT *, unnest(if(len(sections) > 0, sections, [NULL])) AS section FROM by_author)
SELECT author, section, count(*) AS reads, count(DISTINCT user_id) AS readers,
       avg(seconds) AS mean_active_seconds
FROM by_both
GROUP BY ALL
