WITH rescaled AS (
    SELECT *, delivered_forecast + cancelled_forecast AS parts,
        if(parts > 0, round_even(total_forecast * cancelled_forecast / parts, 0), 0)::BIGINT AS cancelled
    FROM {current_forecasts}
)
SELECT store_id, period, total_forecast, total_forecast - cancelled AS delivered_forecast,
    cancelled AS cancelled_forecast, total_forecast - parts AS mismatch
FROM rescaled
