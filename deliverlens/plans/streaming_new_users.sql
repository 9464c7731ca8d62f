-- streaming_new_users: DuckDB statement over the input tables registered as views.
WITH firsts AS (SELECT user_id, CAST(MIN(time) AS DATE) AS fd FROM user_actions GROUP BY user_id),
daily AS (SELECT fd AS date, COUNT(*) AS n FROM firsts GROUP BY fd)
SELECT date, CAST(n AS BIGINT) AS new_users,
       CAST(SUM(n) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_users
FROM daily ORDER BY date
