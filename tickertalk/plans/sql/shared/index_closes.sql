SELECT series, day, arg_max(value, line_no) AS price FROM ({{index_values}}) GROUP BY ALL
