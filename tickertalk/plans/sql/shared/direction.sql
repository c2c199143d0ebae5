CASE weight WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END
