WITH kept AS (
    SELECT order_id, creation_time::DATE AS date, product_ids FROM delivery_orders
    WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order')
),
placed AS (
    SELECT order_id, date,
           coalesce(nullif(lower(trim(region)), ''), 'unknown') AS region,
           coalesce(nullif(lower(trim(platform)), ''), 'unknown') AS platform,
           coalesce(nullif(lower(trim(payment_method)), ''), 'unknown') AS payment_method
    FROM kept LEFT JOIN order_details USING (order_id)
),
priced AS (
    SELECT order_id, sum(price) AS value
    FROM (SELECT order_id, unnest(product_ids) AS product_id FROM kept) JOIN products USING (product_id) GROUP BY order_id
),
creators AS (SELECT DISTINCT order_id, user_id FROM user_actions WHERE action = 'create_order'),
sums AS (
    SELECT date, region, platform, payment_method, grouping(date, region, platform, payment_method) AS level,
           count(*) AS orders, coalesce(sum(value), 0)::DECIMAL(38, 2) AS revenue
    FROM placed LEFT JOIN priced USING (order_id) GROUP BY CUBE (date, region, platform, payment_method)
),
buyers AS (
    SELECT date, region, platform, payment_method, grouping(date, region, platform, payment_method) AS level, count(DISTINCT user_id) AS buyers
    FROM placed JOIN creators USING (order_id) GROUP BY CUBE (date, region, platform, payment_method)
)
SELECT s.date, s.region, s.platform, s.payment_method, orders, coalesce(buyers, 0) AS buyers, revenue
FROM sums s LEFT JOIN buyers b
  ON s.level = b.level AND s.date IS NOT DISTINCT FROM b.date AND s.region IS NOT DISTINCT FROM b.region
 AND s.platform IS NOT DISTINCT FROM b.platform AND s.payment_method IS NOT DISTINCT FROM b.payment_method
WHERE orders > 0
