-- Net paid and joined lines per (store, floor space), every matching store row joined.
SELECT ss_store_sk, s_floor_space, SUM(ss_net_paid) AS net, COUNT(*) AS lines
FROM store_sales JOIN stores ON ss_store_sk = s_store_sk
WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268
GROUP BY ss_store_sk, s_floor_space
