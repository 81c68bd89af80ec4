SELECT 'purchases' AS table_name, count(*) AS row_count FROM purchases UNION ALL SELECT 'menu' AS table_name, count(*) AS row_count FROM menu UNION ALL SELECT 'members' AS table_name, count(*) AS row_count FROM members
