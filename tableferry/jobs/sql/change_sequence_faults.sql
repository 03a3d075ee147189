-- Signs of lost, repeated or disordered changes.
WITH changes AS (
    SELECT *, lag(lsn) OVER by_key AS previous_lsn, lag(op) OVER by_key AS previous_op,
        lag(committed_at) OVER by_key AS previous_at
    FROM (SELECT lsn, op, committed_at, location_id, count(*) AS deliveries FROM location_changes GROUP BY ALL)
    WINDOW by_key AS (PARTITION BY location_id ORDER BY lsn)
),
checked AS (
    SELECT lsn, unnest([
        if(deliveries > 1, 'redelivered', NULL),
        if(op = 'insert' AND previous_op <> 'delete', 'insert_on_live_row', NULL),
        if(op <> 'insert' AND previous_op = 'delete', 'change_after_delete', NULL),
        if(committed_at < previous_at, 'time_reversed', NULL)
    ]) AS fault, location_id, previous_lsn
    FROM changes
)
SELECT * FROM checked WHERE fault IS NOT NULL
