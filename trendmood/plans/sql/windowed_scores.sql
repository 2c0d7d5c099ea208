-- Each valid record once for each of the three windows that hold it.
SELECT *, time_bucket(INTERVAL 10 SECOND, record_ts) + to_seconds(unnest([10, 20, 30])) AS window_end
FROM ${valid_scores}
