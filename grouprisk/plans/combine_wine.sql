SELECT *, 'white' AS color FROM wine_white
UNION ALL
SELECT *, 'red' AS color FROM wine_red
