-- The leaderboard of the window that ended most recently at the newest valid record.
SELECT * FROM ${sentiment_leaderboard} QUALIFY window_end = max(window_start) OVER ()
