-- The last shipped line of each order and line number. Ties fall to the other columns.
SELECT l_orderkey AS order_id, l_linenumber AS line_no, l_quantity AS quantity, l_extendedprice AS price,
    l_discount AS discount, l_returnflag AS return_flag, l_shipdate AS shipped_at
FROM lineitem
WHERE line_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, line_no
    ORDER BY shipped_at DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST, discount DESC NULLS LAST,
        return_flag DESC NULLS LAST
) = 1
