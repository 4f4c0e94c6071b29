-- The 3 least-sold items in each of the 2 stores selling the most units, NULL groups kept.
WITH units AS (
  SELECT ss_store_sk, ss_item_sk, SUM(CAST(ss_quantity AS BIGINT)) AS units
  FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268
  GROUP BY ss_store_sk, ss_item_sk),
totals AS (
  SELECT ss_store_sk, SUM(CAST(ss_quantity AS BIGINT)) AS store_total
  FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268
  GROUP BY ss_store_sk),
top AS (
  SELECT * FROM totals ORDER BY store_total DESC NULLS LAST, ss_store_sk ASC NULLS FIRST LIMIT 2),
ranked AS (
  SELECT u.ss_store_sk, u.ss_item_sk, u.units, t.store_total,
         row_number() OVER (PARTITION BY u.ss_store_sk ORDER BY u.units ASC NULLS FIRST, u.ss_item_sk ASC NULLS FIRST) AS rn
  FROM units u JOIN top t ON u.ss_store_sk = t.ss_store_sk)
SELECT 'ss_store_sk_' || CAST(ss_store_sk AS VARCHAR) AS store,
       'ss_item_sk_' || CAST(ss_item_sk AS VARCHAR) AS item,
       units AS quantity
FROM ranked WHERE rn <= 3
ORDER BY store_total DESC NULLS LAST, ss_store_sk, units ASC NULLS FIRST, ss_item_sk ASC NULLS FIRST
