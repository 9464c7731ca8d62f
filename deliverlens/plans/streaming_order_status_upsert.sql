-- streaming_order_status_upsert: DuckDB statement over the input tables registered as views.
WITH events AS (
  SELECT order_id, user_id AS actor_id, action, time FROM user_actions
  UNION ALL
  SELECT order_id, courier_id AS actor_id, action, time FROM courier_actions
),
last_deliver AS (
  SELECT order_id, MIN(actor_id) AS courier_id FROM events e
  WHERE action = 'deliver_order'
    AND time = (SELECT MAX(time) FROM events x WHERE x.order_id = e.order_id AND x.action = 'deliver_order')
  GROUP BY order_id
),
last_accept AS (
  SELECT order_id, MIN(actor_id) AS courier_id FROM events e
  WHERE action = 'accept_order'
    AND time = (SELECT MAX(time) FROM events x WHERE x.order_id = e.order_id AND x.action = 'accept_order')
  GROUP BY order_id
),
s AS (
  SELECT order_id,
         COALESCE(MIN(CASE WHEN action = 'create_order' THEN actor_id END),
                  MIN(CASE WHEN action = 'cancel_order' THEN actor_id END)) AS user_id,
         MIN(CASE WHEN action = 'create_order' THEN time END) AS created_at,
         MIN(CASE WHEN action = 'cancel_order' THEN time END) AS cancelled_at,
         MIN(CASE WHEN action = 'accept_order' THEN time END) AS accepted_at,
         MAX(CASE WHEN action = 'deliver_order' THEN time END) AS delivered_at
  FROM events GROUP BY order_id
)
SELECT s.*, COALESCE(d.courier_id, a.courier_id) AS courier_id
FROM s LEFT JOIN last_deliver d ON d.order_id = s.order_id LEFT JOIN last_accept a ON a.order_id = s.order_id
