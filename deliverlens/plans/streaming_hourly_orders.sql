-- streaming_hourly_orders: DuckDB statement over the input tables registered as views.
SELECT CAST(date_trunc('hour', time) AS TIMESTAMP) AS window_start,
       CAST(COUNT(DISTINCT CASE WHEN action = 'create_order' THEN order_id END) AS BIGINT) AS created_orders,
       CAST(COUNT(DISTINCT CASE WHEN action = 'cancel_order' THEN order_id END) AS BIGINT) AS cancel_events,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS active_users
FROM user_actions GROUP BY 1 ORDER BY 1
