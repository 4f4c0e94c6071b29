-- Net paid per store and year with the previous year and growth.
WITH y AS (
  SELECT ss_store_sk, CAST(year(DATE '1970-01-01' + (ss_sold_date_sk - 2440588)) AS INTEGER) AS year,
         SUM(ss_net_paid) AS net
  FROM store_sales WHERE ss_sold_date_sk IS NOT NULL AND ss_store_sk IS NOT NULL GROUP BY 1, 2)
SELECT a.ss_store_sk, a.year, a.net, b.net AS prev_net,
       CASE WHEN b.net <> 0 THEN CAST(a.net - b.net AS DOUBLE) / CAST(b.net AS DOUBLE) END AS growth
FROM y a LEFT JOIN y b ON a.ss_store_sk = b.ss_store_sk AND a.year = b.year + 1
