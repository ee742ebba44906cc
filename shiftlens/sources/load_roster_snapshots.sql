-- Roster table: distinct daily roster rows.
SELECT DISTINCT * FROM operations_info
