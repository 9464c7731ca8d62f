WITH placed AS (
    SELECT user_id, order_id, min(time) AS time
    FROM user_actions
    WHERE action = 'create_order' AND order_id NOT IN (SELECT order_id FROM user_actions WHERE action = 'cancel_order')
    GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time, order_id) AS turn FROM placed),
followed AS (
    SELECT a.user_id, b.user_id IS NOT NULL AS back,
           coalesce(b.time::DATE, (SELECT max(time)::DATE FROM user_actions WHERE action = 'create_order')) - a.time::DATE AS day
    FROM ranked a LEFT JOIN ranked b ON b.user_id = a.user_id AND b.turn = 2
    WHERE a.turn = 1
),
grouped AS (
    SELECT ads_campaign, day, back
    FROM followed LEFT JOIN (SELECT DISTINCT user_id, ads_campaign FROM campaign_users) USING (user_id)
),
returns AS (
    SELECT r.ads_campaign, r.day, r.returned,
           (SELECT count(*) FROM grouped g WHERE g.ads_campaign IS NOT DISTINCT FROM r.ads_campaign AND g.day >= r.day) AS at_risk
    FROM (SELECT ads_campaign, day, count(*) AS returned FROM grouped WHERE back GROUP BY ALL) r
)
SELECT ads_campaign, day::INT AS day, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY ads_campaign ORDER BY day) AS not_returned
FROM returns
