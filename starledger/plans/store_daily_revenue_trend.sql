-- Least-squares trend of each store's daily net paid over 2451146..2452268.
WITH d AS (
  SELECT ss_store_sk, CAST(ss_sold_date_sk - 2451146 AS DOUBLE) AS x, CAST(SUM(ss_net_paid) AS DOUBLE) AS y
  FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL
  GROUP BY ss_store_sk, ss_sold_date_sk HAVING SUM(ss_net_paid) IS NOT NULL)
SELECT ss_store_sk, COUNT(*) AS days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM d GROUP BY ss_store_sk HAVING COUNT(*) >= 2 AND var_pop(x) > 0
