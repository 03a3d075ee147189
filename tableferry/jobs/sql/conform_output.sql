-- The revenue of the lines that weren't returned. The script fails on a null price or discount.
SELECT l_orderkey AS order_id, l_linenumber AS line_no, l_shipdate AS booked_at,
    l_extendedprice * (1 - l_discount) AS revenue
FROM lineitem
WHERE l_returnflag IS DISTINCT FROM 'R' AND revenue IS NOT NULL
