-- The 10 items with the most units, with their number of selling stores.
WITH i AS (
  SELECT ss_item_sk, SUM(CAST(ss_quantity AS BIGINT)) AS units, COUNT(DISTINCT ss_store_sk) AS stores
  FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_item_sk IS NOT NULL GROUP BY 1)
SELECT ss_item_sk, units, stores, CAST(row_number() OVER (ORDER BY units DESC, ss_item_sk) AS INTEGER) AS item_rank
FROM i WHERE units IS NOT NULL ORDER BY units DESC, ss_item_sk LIMIT 10
