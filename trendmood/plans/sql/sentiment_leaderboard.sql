-- The titles of every window in order of their mean score.
SELECT *,
       (row_number() OVER (PARTITION BY window_end ORDER BY round(avg_score, 12) DESC, title))::INTEGER AS place,
       regexp_replace(printf('%.2f', avg_score), '0$', '') AS score_label
FROM ${sliding_topic_sentiment}
