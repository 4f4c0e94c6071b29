-- Units and distinct items per store over 2451146..2452268.
SELECT ss_store_sk, SUM(CAST(ss_quantity AS BIGINT)) AS units, COUNT(DISTINCT ss_item_sk) AS items
FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 GROUP BY ss_store_sk
