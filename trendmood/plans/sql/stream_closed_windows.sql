-- The windows that ended at least 30 seconds before the newest valid record, if no record is left out as late.
SELECT * FROM ${sliding_topic_sentiment} QUALIFY window_end + INTERVAL 30 SECOND <= max(window_start) OVER ()
