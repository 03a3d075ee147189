-- The orders of either load. Only those of the second have the new column.
SELECT *, CASE WHEN o_orderstatus <> 'P' THEN o_orderstatus = 'O' END AS is_open
FROM orders
WHERE o_orderstatus IS NOT NULL
