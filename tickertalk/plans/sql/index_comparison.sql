SELECT panel, series, day, value
FROM ({{index_values}})
JOIN (SELECT DISTINCT list_name AS panel, line AS bourse FROM lookup_lines WHERE starts_with(list_name, 'panel_')) USING (bourse)
