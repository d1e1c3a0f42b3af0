SELECT *, min(generated_at) OVER (PARTITION BY store_id, period) AS first_generated_at
FROM {runs}
QUALIFY generated_at = max(generated_at) OVER (PARTITION BY store_id, period)
