-- Each burst beside the same title's burst before it.
SELECT title, burst_start, n, avg_score,
       lag(burst_start) OVER in_time AS previous_start, lag(avg_score) OVER in_time AS previous_score,
       CASE WHEN round(avg_score - previous_score, 9) >= 0.2 THEN 'up'
            WHEN round(avg_score - previous_score, 9) <= -0.2 THEN 'down' ELSE 'steady' END AS direction
FROM ${stream_topic_bursts}
WINDOW in_time AS (PARTITION BY title ORDER BY burst_start)
QUALIFY previous_start IS NOT NULL
