-- streaming_daily_revenue: DuckDB statement over the input tables registered as views.
WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
created AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'create_order'),
elements AS (
  SELECT order_id, CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id
  FROM delivery_orders
  WHERE order_id NOT IN (SELECT order_id FROM cancelled)
),
daily AS (
  SELECT e.date, SUM(CASE WHEN e.order_id IN (SELECT order_id FROM created) THEN p.price END) AS revenue
  FROM elements e LEFT JOIN products p USING (product_id)
  GROUP BY e.date
),
w AS (
  SELECT date, revenue, SUM(revenue) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_revenue,
         LAG(revenue) OVER (ORDER BY date) AS prev
  FROM daily
)
SELECT date, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue,
       CAST(sign(CAST(ROUND((revenue - prev) * 100) AS HUGEINT) * 100) * sign(NULLIF((CAST(ROUND((prev) * 100) AS HUGEINT)), 0)) * ((2 * abs(CAST(ROUND((revenue - prev) * 100) AS HUGEINT) * 100) * 100 + abs(NULLIF((CAST(ROUND((prev) * 100) AS HUGEINT)), 0))) // (2 * abs(NULLIF((CAST(ROUND((prev) * 100) AS HUGEINT)), 0)))) / 100 AS DECIMAL(38,2)) AS revenue_change
FROM w ORDER BY date
