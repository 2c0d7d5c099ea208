-- Ten-minute means, and means over all earlier records with weights that halve every hour.
WITH buckets AS (
    SELECT title, time_bucket(INTERVAL 10 MINUTE, record_ts) AS bucket_start, count(*) AS n, avg(score) AS avg_score
    FROM ${valid_scores}
    GROUP BY title, bucket_start
), weighted AS (
    SELECT later.*, earlier.avg_score AS earlier_score,
           earlier.n * pow(0.5, epoch(later.bucket_start - earlier.bucket_start) / 3600) AS weight
    FROM buckets AS later
    JOIN buckets AS earlier ON earlier.title = later.title AND earlier.bucket_start <= later.bucket_start
)
SELECT title, bucket_start, n, avg_score, sum(weight * earlier_score) / sum(weight) AS smoothed_score
FROM weighted
GROUP BY ALL
