-- Mean scores by hour, by day and overall, per title and over all titles.
WITH periods AS (
    SELECT title, score, unnest(['hour', 'day', 'total']) AS grain,
           unnest([strftime(record_ts, '%Y-%m-%d %H'), strftime(record_ts, '%Y-%m-%d'), '']) AS period_key
    FROM ${valid_scores}
)
SELECT grain, period_key, grouping(title) = 1 AS all_titles, coalesce(title, '') AS title,
       count(*) AS n, avg(score) AS avg_score
FROM periods
GROUP BY grain, period_key, ROLLUP (title)
