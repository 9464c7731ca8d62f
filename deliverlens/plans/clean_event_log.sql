WITH logged AS (
    SELECT 'user_actions' AS source, user_id AS actor_id, order_id, action, time
    FROM user_actions WHERE action IN ('create_order', 'cancel_order')
    UNION ALL
    SELECT 'courier_actions', courier_id, order_id, action, time
    FROM courier_actions WHERE action IN ('accept_order', 'deliver_order')
)
SELECT source, actor_id, order_id, action, time, time::DATE AS event_date, count(*) AS copies
FROM logged
WHERE order_id IN (SELECT order_id FROM delivery_orders)
GROUP BY ALL
