WITH cells AS (
    SELECT *
    FROM (SELECT 'stored' AS snapshot, * FROM companies_raw
          UNION ALL BY NAME
          SELECT 'download' AS snapshot, * FROM register_bulk_load)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot))))
), counted AS (
    SELECT snapshot, column_name, value, count(*) AS times, CASE
        WHEN value IS NULL OR value = '' THEN 'missing'
        WHEN value IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                       '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'token'
        ELSE 'ordinary'
    END AS kind
    FROM cells
    GROUP BY snapshot, column_name, value
)
SELECT snapshot, column_name,
       CAST(sum(times) AS BIGINT) AS row_count,
       CAST(sum(if(kind = 'missing', times, 0)) AS BIGINT) AS missing_values,
       CAST(sum(if(kind = 'token', times, 0)) AS BIGINT) AS token_values,
       count(*) FILTER (kind = 'ordinary') AS distinct_values,
       CAST(max(length(value)) FILTER (kind = 'ordinary') AS INT) AS max_length,
       first(value ORDER BY times DESC, value) FILTER (kind = 'ordinary') AS top_value,
       max(if(kind = 'ordinary', times, 0)) AS top_count
FROM counted
GROUP BY snapshot, column_name
