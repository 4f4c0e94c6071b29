-- Top 10 (store, floor space) groups by net paid, every matching store row joined.
SELECT ss_store_sk, s_floor_space, SUM(ss_net_paid) AS net
FROM store_sales JOIN stores ON ss_store_sk = s_store_sk
WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL
GROUP BY ss_store_sk, s_floor_space
ORDER BY net DESC NULLS LAST, s_floor_space DESC NULLS LAST, ss_store_sk ASC
LIMIT 10
