-- valid_orders: DuckDB statement over the input tables registered as views.
WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order')
SELECT order_id, creation_time, product_ids FROM delivery_orders
WHERE order_id NOT IN (SELECT order_id FROM cancelled)
