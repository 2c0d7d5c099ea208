-- How many records lie further behind the newest earlier arrival than each wait.
WITH lateness AS (
    SELECT max(epoch_us(record_ts)) OVER (
               ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - epoch_us(record_ts) AS micros
    FROM score_records
)
SELECT wait_seconds, count(micros) AS n_late,
       count(micros) / greatest((SELECT count(*) FROM score_records), 1) AS late_share
FROM unnest([0, 10, 30, 60, 600, 3600, 86400]) AS waits(wait_seconds)
LEFT JOIN lateness ON micros > wait_seconds::BIGINT * 1000000
GROUP BY wait_seconds
