-- The newest forecast of each store and day.
SELECT * FROM {runs}
QUALIFY row_number() OVER (PARTITION BY store_id, period ORDER BY generated_at DESC) = 1
