-- Each title's overall mean and newest score.
SELECT title, count(*) AS n, avg(score) AS avg_score, min(record_ts) AS first_ts, max(record_ts) AS last_ts,
       last(score ORDER BY record_ts, record_id) AS last_score
FROM ${valid_scores}
GROUP BY title
