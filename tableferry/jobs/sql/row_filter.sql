-- The returned lines with their refunds.
SELECT l_orderkey AS order_id, l_linenumber AS line_no, l_quantity AS quantity, l_extendedprice AS price,
    l_discount AS discount, l_returnflag AS return_flag, l_shipdate AS shipped_at,
    l_extendedprice * (1 - l_discount) AS refund
FROM lineitem
WHERE l_returnflag = 'R'
