-- Each window's figures over the records that arrived while it could be shown, and over all records.
SELECT window_end, title,
       count(*) FILTER (arrived_at < window_end + INTERVAL 10 SECOND) AS n_shown,
       avg(score) FILTER (arrived_at < window_end + INTERVAL 10 SECOND) AS shown_score,
       count(*) AS n_final, avg(score) AS final_score
FROM ${windowed_scores}
GROUP BY window_end, title
