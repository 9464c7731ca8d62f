WITH steps AS (
    SELECT *, coalesce(time - lag(time) OVER w >= INTERVAL 30 MINUTE, true)::INT AS begins
    FROM (SELECT DISTINCT user_id, order_id, action, time FROM user_actions)
    WINDOW w AS (PARTITION BY user_id ORDER BY time)
),
visits AS (
    SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY time) AS visit,
           order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order') AS kept
    FROM steps
),
cancels AS (
    SELECT user_id, visit, order_id, min(time) AS time FROM visits WHERE action = 'cancel_order' GROUP BY ALL
),
replaced AS (
    SELECT user_id, visit, count(*) AS replaced
    FROM cancels c
    WHERE EXISTS (
        SELECT 1 FROM visits v
        WHERE v.user_id = c.user_id AND v.visit = c.visit AND v.action = 'create_order' AND v.kept AND v.time > c.time
    )
    GROUP BY ALL
)
SELECT user_id, min(time) AS started, max(time) AS ended,
       count(DISTINCT order_id) FILTER (action = 'create_order') AS created,
       count(DISTINCT order_id) FILTER (action = 'cancel_order') AS cancelled,
       coalesce(any_value(replaced), 0) AS replaced,
       count(DISTINCT order_id) FILTER (action = 'cancel_order') - coalesce(any_value(replaced), 0) AS lost
FROM visits LEFT JOIN replaced USING (user_id, visit)
GROUP BY user_id, visit
