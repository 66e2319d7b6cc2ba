-- nests: newest_verdicts, entry_verdicts
SELECT source, origin, position,
    CASE
        WHEN id IS NULL THEN if(source = 'page' AND position < 0, 'unreadable', 'invalid')
        WHEN source = 'line' THEN 'loaded'
        WHEN id IN (SELECT id FROM entry_verdicts WHERE source = 'page') THEN 'duplicate'
        WHEN row_number() OVER (PARTITION BY source, id ORDER BY right(origin, 21), origin, position) = 1 THEN 'loaded'
        ELSE 'duplicate'
    END AS outcome,
    id, stop, event_time
FROM newest_verdicts SEMI JOIN (SELECT source, origin FROM entry_verdicts WHERE id IS NULL) USING (source, origin)
