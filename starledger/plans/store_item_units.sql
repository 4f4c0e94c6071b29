-- Units per (store, item) over 2451146..2452268.
SELECT ss_store_sk, ss_item_sk, SUM(CAST(ss_quantity AS BIGINT)) AS units
FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 GROUP BY ss_store_sk, ss_item_sk
