-- Each title's runs of records that are at most 60 seconds apart.
WITH marked AS (
    SELECT *, record_ts > lag(record_ts) OVER (PARTITION BY title ORDER BY record_ts) + INTERVAL 60 SECOND AS opens
    FROM ${valid_scores}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY title ORDER BY record_ts) AS burst_no FROM marked
)
SELECT title, min(record_ts) AS burst_start, max(record_ts) AS burst_end, count(*) AS n, avg(score) AS avg_score
FROM numbered
GROUP BY title, burst_no
