-- Store days more than three population standard deviations from the store's mean day.
WITH d AS (
  SELECT ss_store_sk, ss_sold_date_sk, SUM(ss_net_paid) AS net
  FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL
  GROUP BY 1, 2 HAVING SUM(ss_net_paid) IS NOT NULL),
s AS (SELECT *, AVG(CAST(net AS DOUBLE)) OVER (PARTITION BY ss_store_sk) AS mean_net,
             stddev_pop(CAST(net AS DOUBLE)) OVER (PARTITION BY ss_store_sk) AS sd FROM d)
SELECT ss_store_sk, ss_sold_date_sk, net, mean_net, (CAST(net AS DOUBLE) - mean_net) / sd AS z
FROM s WHERE sd > 0 AND abs((CAST(net AS DOUBLE) - mean_net) / sd) > 3
