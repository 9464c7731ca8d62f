WITH carried AS (
    SELECT order_id, min(time) FILTER (action = 'accept_order') AS accepted, max(time) FILTER (action = 'deliver_order') AS delivered
    FROM courier_actions
    WHERE order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order')
    GROUP BY order_id
),
trips AS (
    SELECT order_id, zone, accepted::DATE AS date, hour(accepted) AS hour, epoch_us(delivered - accepted) / 60000000.0 AS minutes
    FROM carried LEFT JOIN order_details USING (order_id)
    WHERE accepted IS NOT NULL AND delivered IS NOT NULL
),
compared AS (SELECT *, minutes - avg(minutes) OVER (PARTITION BY hour) AS extra FROM trips),
couriers AS (
    SELECT zone, date, count(DISTINCT courier_id) AS couriers
    FROM trips JOIN courier_actions USING (order_id) WHERE action = 'deliver_order' GROUP BY ALL
)
SELECT c.zone, c.date, count(*) AS orders, any_value(couriers) AS couriers,
       round(count(*) / any_value(couriers), 2)::DECIMAL(38, 2) AS orders_per_courier,
       round(avg(minutes), 2)::DECIMAL(38, 2) AS mean_minutes, round(avg(extra), 2)::DECIMAL(38, 2) AS extra_minutes
FROM compared c JOIN couriers k ON c.zone IS NOT DISTINCT FROM k.zone AND c.date = k.date
GROUP BY c.zone, c.date
