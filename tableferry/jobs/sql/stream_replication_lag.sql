-- Change volume and capture lag per hour of commit time.
WITH changes AS (
    SELECT DISTINCT lsn, op, committed_at, epoch_us(_sdc_extracted_at) - epoch_us(committed_at) AS lag_micros
    FROM location_changes
)
SELECT date_trunc('hour', committed_at) AS hour_start, count(*) AS change_count,
    count(*) FILTER (op = 'delete') AS delete_count, sum(lag_micros) / 1e6 / count(*) AS mean_lag_seconds,
    max(lag_micros) / 1e6 AS max_lag_seconds, count(*) FILTER (lag_micros > 3600e6) AS late_count
FROM changes
GROUP BY ALL
