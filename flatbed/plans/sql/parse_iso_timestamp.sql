SELECT e.eventId AS eventid, e.openedAt AS openedat,
       CASE WHEN e.openedAt >= '0001' AND regexp_full_match(
                e.openedAt, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
            THEN TRY_CAST(e.openedAt[:19] AS TIMESTAMP) END AS timestamp
FROM (SELECT *, unnest(events) AS e FROM reader_envelopes)
