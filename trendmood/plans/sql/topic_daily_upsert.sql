-- The daily topic means, computed from all records at once.
SELECT record_ts::DATE AS utc_day, title, count(*) AS n, avg(score) AS avg_score, max(arrived_at) AS last_arrived_at
FROM ${valid_scores}
GROUP BY utc_day, title
