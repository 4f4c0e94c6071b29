-- Daily net paid per store with the trailing seven-day total.
WITH d AS (
  SELECT ss_store_sk, ss_sold_date_sk, SUM(ss_net_paid) AS net FROM store_sales
  WHERE ss_sold_date_sk IS NOT NULL AND ss_store_sk IS NOT NULL GROUP BY 1, 2)
SELECT ss_store_sk, ss_sold_date_sk, net,
       CAST(SUM(net) OVER (PARTITION BY ss_store_sk ORDER BY ss_sold_date_sk RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS net_7d
FROM d
