-- The least-sold-items report over rows carrying date, store, item and quantity.
WITH clean AS (
  SELECT * FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL
    AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL),
units AS (
  SELECT ss_store_sk, ss_item_sk, SUM(CAST(ss_quantity AS BIGINT)) AS units FROM clean GROUP BY 1, 2),
top AS (
  SELECT ss_store_sk, SUM(CAST(ss_quantity AS BIGINT)) AS store_total FROM clean GROUP BY 1
  ORDER BY store_total DESC, ss_store_sk ASC LIMIT 2),
ranked AS (
  SELECT u.*, t.store_total,
         row_number() OVER (PARTITION BY u.ss_store_sk ORDER BY u.units, u.ss_item_sk) AS rn
  FROM units u JOIN top t ON u.ss_store_sk = t.ss_store_sk)
SELECT 'ss_store_sk_' || CAST(ss_store_sk AS VARCHAR) AS store,
       'ss_item_sk_' || CAST(ss_item_sk AS VARCHAR) AS item, units AS quantity
FROM ranked WHERE rn <= 3
ORDER BY store_total DESC, ss_store_sk, units, ss_item_sk
