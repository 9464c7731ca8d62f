-- incremental_daily_profit: DuckDB statement over the input tables registered as views.
WITH cancelled AS (SELECT DISTINCT order_id FROM user_actions WHERE action = 'cancel_order'),
vat_names AS (SELECT DISTINCT name FROM vat_reduced),
product_vat AS (
  SELECT p.product_id, p.name, p.price,
         CAST(CASE WHEN v.name IS NOT NULL THEN 0.10 ELSE 0.20 END AS DECIMAL(4,2)) AS rate,
         CASE WHEN v.name IS NOT NULL THEN CAST(sign(CAST(ROUND((p.price) * 100) AS HUGEINT) * 10) * sign(NULLIF((11000), 0)) * ((2 * abs(CAST(ROUND((p.price) * 100) AS HUGEINT) * 10) * 100 + abs(NULLIF((11000), 0))) // (2 * abs(NULLIF((11000), 0)))) / 100 AS DECIMAL(38,2))
              ELSE CAST(sign(CAST(ROUND((p.price) * 100) AS HUGEINT) * 20) * sign(NULLIF((12000), 0)) * ((2 * abs(CAST(ROUND((p.price) * 100) AS HUGEINT) * 20) * 100 + abs(NULLIF((12000), 0))) // (2 * abs(NULLIF((12000), 0)))) / 100 AS DECIMAL(38,2)) END AS vat
  FROM products p LEFT JOIN vat_names v ON lower(p.name) = v.name
),
elements AS (
  SELECT CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id
  FROM delivery_orders WHERE order_id NOT IN (SELECT order_id FROM cancelled)
),
sales AS (
  SELECT e.date, SUM(v.price) AS revenue, SUM(v.vat) AS tax
  FROM elements e JOIN product_vat v USING (product_id) GROUP BY e.date
),
assembled AS (
  SELECT CAST(creation_time AS DATE) AS date, COUNT(*) AS n
  FROM delivery_orders WHERE order_id NOT IN (SELECT order_id FROM cancelled) GROUP BY 1
),
courier_days AS (
  SELECT courier_id, CAST(time AS DATE) AS date, COUNT(*) AS n
  FROM courier_actions WHERE action = 'deliver_order' GROUP BY 1, 2
),
deliveries AS (
  SELECT date, SUM(n) AS delivered, COUNT(*) FILTER (WHERE n >= 5) AS bonus_couriers FROM courier_days GROUP BY date
),
cost_days AS (
  SELECT COALESCE(a.date, d.date) AS date, COALESCE(a.n, 0) AS assembled,
         COALESCE(d.delivered, 0) AS delivered, COALESCE(d.bonus_couriers, 0) AS bonus_couriers
  FROM assembled a FULL JOIN deliveries d ON a.date = d.date
),
rates AS (
  SELECT *, LEAD(valid_from) OVER (ORDER BY valid_from) AS valid_to FROM cost_rates
),
costs AS (
  SELECT c.*, r.fixed_cost AS fixed, r.assembly_cost * c.assembled AS assembly,
         r.delivery_cost * c.delivered AS delivery, r.bonus_cost * c.bonus_couriers AS bonus,
         r.fixed_cost + r.assembly_cost * c.assembled + r.delivery_cost * c.delivered
           + r.bonus_cost * c.bonus_couriers AS costs
  FROM cost_days c LEFT JOIN rates r ON c.date >= r.valid_from AND (r.valid_to IS NULL OR c.date < r.valid_to)
),
base AS (
  SELECT s.date, s.revenue, c.costs, s.tax, s.revenue - c.costs - s.tax AS gp
  FROM sales s LEFT JOIN costs c ON c.date = s.date
),
w AS (
  SELECT *, SUM(revenue) OVER w1 AS tr, SUM(costs) OVER w1 AS tc, SUM(tax) OVER w1 AS tt, SUM(gp) OVER w1 AS tg
  FROM base WINDOW w1 AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT date, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(costs AS DECIMAL(38,2)) AS costs, CAST(tax AS DECIMAL(38,2)) AS tax, CAST(gp AS DECIMAL(38,2)) AS gross_profit,
       CAST(tr AS DECIMAL(38,2)) AS total_revenue, CAST(tc AS DECIMAL(38,2)) AS total_costs, CAST(tt AS DECIMAL(38,2)) AS total_tax, CAST(tg AS DECIMAL(38,2)) AS total_gross_profit,
       CAST(sign(CAST(ROUND((gp) * 100) AS HUGEINT) * 100) * sign(NULLIF((CAST(ROUND((revenue) * 100) AS HUGEINT)), 0)) * ((2 * abs(CAST(ROUND((gp) * 100) AS HUGEINT) * 100) * 100 + abs(NULLIF((CAST(ROUND((revenue) * 100) AS HUGEINT)), 0))) // (2 * abs(NULLIF((CAST(ROUND((revenue) * 100) AS HUGEINT)), 0)))) / 100 AS DECIMAL(38,2)) AS gross_profit_ratio, CAST(sign(CAST(ROUND((tg) * 100) AS HUGEINT) * 100) * sign(NULLIF((CAST(ROUND((tr) * 100) AS HUGEINT)), 0)) * ((2 * abs(CAST(ROUND((tg) * 100) AS HUGEINT) * 100) * 100 + abs(NULLIF((CAST(ROUND((tr) * 100) AS HUGEINT)), 0))) // (2 * abs(NULLIF((CAST(ROUND((tr) * 100) AS HUGEINT)), 0)))) / 100 AS DECIMAL(38,2)) AS total_gross_profit_ratio
FROM w ORDER BY date
