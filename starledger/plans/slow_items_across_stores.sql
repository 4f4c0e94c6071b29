-- Items among the 100 least sold of any store, over 2451146..2452268.
WITH units AS (
  SELECT ss_store_sk, ss_item_sk, SUM(CAST(ss_quantity AS BIGINT)) AS units FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268
    AND ss_store_sk IS NOT NULL AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
  GROUP BY ss_store_sk, ss_item_sk),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ss_store_sk ORDER BY units, ss_item_sk) AS position FROM units)
SELECT ss_item_sk, COUNT(*) FILTER (position <= 100) AS stores_listed, COUNT(*) AS stores_selling,
       COUNT(*) FILTER (position <= 100) / COUNT(*) AS listed_share, SUM(units) FILTER (position <= 100) AS listed_units,
       CAST(MIN(position) AS INTEGER) AS best_position
FROM ranked GROUP BY ss_item_sk HAVING MIN(position) <= 100
