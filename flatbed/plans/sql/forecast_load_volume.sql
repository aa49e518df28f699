-- The trend is the slope within weekdays and within weekends; each kind of day has its own level.
WITH loads AS (SELECT DISTINCT * FROM audit_events WHERE msg_type = 'load'),
calendar AS (
    SELECT table_name,
           unnest(generate_series(min(logged_at)::DATE, (SELECT max(logged_at)::DATE FROM loads),
                                  INTERVAL 1 DAY))::DATE AS day
    FROM loads GROUP BY table_name),
volumes AS (
    SELECT c.table_name, c.day, coalesce(sum(row_count), 0)::BIGINT AS rows_loaded
    FROM calendar c LEFT JOIN loads l ON l.table_name = c.table_name AND l.logged_at::DATE = c.day
    GROUP BY ALL),
points AS (
    SELECT table_name, max(day) OVER () AS last_day, day - last_day AS t, rows_loaded AS y,
           isodow(day) > 5 AS weekend
    FROM volumes
    QUALIFY count(*) OVER (PARTITION BY table_name) >= 14),
kinds AS (
    SELECT table_name, last_day, weekend,
           sum(regr_sxy(y, t)) OVER (PARTITION BY table_name)
               / sum(regr_sxx(y, t)) OVER (PARTITION BY table_name) AS daily_trend,
           avg(y) - daily_trend * avg(t) AS level
    FROM points GROUP BY table_name, last_day, weekend),
fits AS (
    SELECT *, sum(if(weekend, level, -level)) OVER (PARTITION BY table_name) AS weekend_effect
    FROM kinds)
SELECT table_name, last_day + t::INTEGER AS day, level + daily_trend * t AS forecast_rows,
       daily_trend, weekend_effect
FROM (SELECT *, unnest(range(1, 8)) AS t FROM fits)
WHERE weekend = (isodow(day) > 5)
