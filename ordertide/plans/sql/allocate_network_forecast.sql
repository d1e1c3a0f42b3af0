WITH newest AS (SELECT max(generated_at) AS run FROM forecast_archive),
network AS (
    SELECT period, sum(total_forecast)::BIGINT AS network_forecast
    FROM {runs} WHERE generated_at = (FROM newest) GROUP BY period
),
weights AS (
    SELECT store_id, count(*) AS weight, sum(count(*)) OVER () AS weight_sum
    FROM {counted_orders} WHERE (FROM newest)::DATE - period BETWEEN 1 AND 56 GROUP BY store_id
),
days AS (SELECT *, unnest((SELECT list(network) FROM network), recursive := true) FROM weights),
shares AS (
    SELECT *, (network_forecast * weight % weight_sum + weight_sum) % weight_sum AS remainder,
        (network_forecast * weight - remainder) // weight_sum AS rounded_down
    FROM days
)
SELECT store_id, period, weight, network_forecast,
    rounded_down::BIGINT + (
        row_number() OVER (PARTITION BY period ORDER BY remainder DESC, store_id)
        <= network_forecast - sum(rounded_down) OVER (PARTITION BY period)
    )::INT AS allocated
FROM shares
