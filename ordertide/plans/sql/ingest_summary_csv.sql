WITH split AS (
    SELECT line_id, store_id, regexp_full_match(raw_line, record) AS has_layout,
        [regexp_extract(raw_line, record, 1), regexp_extract(raw_line, record, 2), regexp_extract(raw_line, record, 3)]
            AS raw
    FROM (
        SELECT *, '("(?:[^"]|"")*"|[^",][^,]*|)' AS field, concat('^', field, ',', field, ',', field, '$') AS record
        FROM summary_csv_lines
    )
    WHERE raw_line NOT IN ('', 'Fecha,Estado,CantidadPedidos')
),
unquoted AS (
    SELECT *, [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS fields FROM split
),
typed AS (
    SELECT *,
        try_strptime(fields[1], ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y']) AS moment,
        [strftime(moment, '%Y-%m-%d'), strftime(moment, '%Y-%m-%d %H:%M:%S'), strftime(moment, '%d/%m/%Y')]
            AS spellings,
        if(list_contains(spellings, fields[1]), moment::DATE, NULL) AS parsed_day,
        if(regexp_full_match(fields[3], '-?[0-9]+'), try_cast(fields[3] AS BIGINT), NULL) AS number
    FROM unquoted
),
checked AS (
    SELECT *, CASE WHEN NOT has_layout THEN 'layout' WHEN parsed_day IS NULL THEN 'date'
        WHEN number IS NULL AND fields[3] IS NOT NULL THEN 'quantity' END AS problem
    FROM typed
)
SELECT line_id, store_id, if(problem IS NULL, parsed_day, NULL) AS period,
    if(problem IS NULL, fields[2], NULL) AS status, if(problem IS NULL, number, NULL) AS quantity, problem
FROM checked
