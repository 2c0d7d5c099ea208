-- The mean score per 30-second window and title.
SELECT window_end - INTERVAL 30 SECOND AS window_start, window_end, title, count(*) AS n, avg(score) AS avg_score
FROM ${windowed_scores}
GROUP BY window_end, title
