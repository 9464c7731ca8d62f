-- streaming_delivery_time: DuckDB statement over the input tables registered as views.
WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
span AS (
  SELECT order_id, MIN(CASE WHEN action = 'accept_order' THEN time END) AS accepted_at,
         MAX(CASE WHEN action = 'deliver_order' THEN time END) AS delivered_at
  FROM courier_actions GROUP BY order_id
),
kept AS (
  SELECT CAST(accepted_at AS DATE) AS date, CAST(epoch_us(delivered_at) - epoch_us(accepted_at) AS HUGEINT) AS us
  FROM span WHERE order_id NOT IN (SELECT order_id FROM cancelled)
),
per_day AS (SELECT date, SUM(us) AS s, COUNT(us) * 60000000 AS n FROM kept GROUP BY date)
SELECT date, CAST(sign(s) * sign(NULLIF((n), 0)) * ((2 * abs(s) * 1 + abs(NULLIF((n), 0))) // (2 * abs(NULLIF((n), 0)))) AS INTEGER) AS minutes_to_deliver FROM per_day ORDER BY date NULLS LAST
