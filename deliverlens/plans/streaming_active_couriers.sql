-- streaming_active_couriers: DuckDB statement over the input tables registered as views.
SELECT CAST(time AS DATE) AS date, CAST(COUNT(DISTINCT courier_id) AS BIGINT) AS couriers_seen,
       CAST(COUNT(DISTINCT CASE WHEN action = 'deliver_order' THEN courier_id END) AS BIGINT) AS delivering_couriers,
       CAST(COUNT(*) FILTER (WHERE action = 'deliver_order') AS BIGINT) AS deliveries,
       CAST(COUNT(*) FILTER (WHERE action = 'accept_order') AS BIGINT) AS accepts
FROM courier_actions GROUP BY 1 ORDER BY 1
