-- Each title's mean, median and shares of extreme scores.
SELECT title, count(*) AS n, avg(score) AS avg_score, median(score) AS median_score,
       avg((score <= 0.2)::DOUBLE) AS negative_share, avg((score >= 0.8)::DOUBLE) AS positive_share,
       2 * least(negative_share, positive_share) AS polarization
FROM ${valid_scores}
GROUP BY title
