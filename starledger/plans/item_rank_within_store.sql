-- Every (store, item) numbered by ascending units, then item key, NULLs first.
WITH u AS (
  SELECT ss_store_sk, ss_item_sk, SUM(CAST(ss_quantity AS BIGINT)) AS units FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 GROUP BY 1, 2)
SELECT ss_store_sk, ss_item_sk, units,
       CAST(row_number() OVER (PARTITION BY ss_store_sk ORDER BY units ASC NULLS FIRST, ss_item_sk ASC NULLS FIRST) AS INTEGER) AS item_rank
FROM u
