SELECT
    column_name,
    column_value,
    count(*) AS frequency,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value) AS position
FROM (UNPIVOT leads ON canal, status, cp, num_nomina INTO NAME column_name VALUE column_value)
GROUP BY column_name, column_value
