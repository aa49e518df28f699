-- Each document's measures, and the verdicts on it and on its host, in DuckDB's dialect.
WITH texts AS (
    SELECT doc_id, nullif(lower(source), '') AS host, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), with_lines AS (
    SELECT *, [line FOR line IN string_split(body, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS words
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(words) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT inside) AS repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS inside FROM repeated)
    GROUP BY doc_id
), checked AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeat_words, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           host
    FROM with_lines LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS size, count_if(base_failed) AS failures,
           sum(failures) OVER () / sum(size) OVER () AS mean
    FROM checked WHERE host IS NOT NULL GROUP BY host
), spread AS (
    SELECT sum(size * (failures / size - mean) ^ 2 / nullif(mean * (1 - mean), 0))
               - (count(*) - 1) AS excess,
           sum(size) - sum(size ^ 2) / sum(size) - (count(*) - 1) AS freedom
    FROM hosts
), prior AS (
    SELECT if(excess > 0 AND freedom > 0, least(greatest(freedom / excess - 1, 2), 1000), 1000)
               AS strength
    FROM spread
), rates AS (
    SELECT host, (failures + mean * strength) / (size + strength) AS host_failure_rate,
           host_failure_rate > 0.5 AS blocked
    FROM (SELECT *, (FROM prior) AS strength FROM hosts)
)
SELECT checked.* EXCLUDE (host), NOT base_failed AND blocked IS NOT TRUE AS kept,
       host, host_failure_rate, blocked IS TRUE AS host_blocked
FROM checked LEFT JOIN rates USING (host)
