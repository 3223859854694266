SELECT l.l_orderkey, l.l_partkey, l.l_extendedprice, o.o_orderpriority
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
WHERE o.o_orderpriority IS NOT NULL
