-- Change of each store's revenue from 1999 to 2000 by new items, dropped items, volume and price.
WITH ids AS (SELECT DISTINCT s_store_sk, s_store_id FROM stores WHERE s_store_sk IS NOT NULL AND s_store_id IS NOT NULL),
items AS (
  SELECT s_store_id, ss_item_sk,
         COALESCE(SUM(ss_quantity) FILTER (ss_sold_date_sk <= 2451544), 0) AS u1, COALESCE(SUM(ss_net_paid) FILTER (ss_sold_date_sk <= 2451544), 0) AS n1,
         COALESCE(SUM(ss_quantity) FILTER (ss_sold_date_sk > 2451544), 0) AS u2, COALESCE(SUM(ss_net_paid) FILTER (ss_sold_date_sk > 2451544), 0) AS n2
  FROM store_sales JOIN ids ON ss_store_sk = s_store_sk
  WHERE ss_sold_date_sk BETWEEN 2451180 AND 2451910 AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL AND ss_net_paid IS NOT NULL
  GROUP BY s_store_id, ss_item_sk)
SELECT s_store_id, SUM(n1) AS net_before, SUM(n2) AS net_after,
       COALESCE(SUM(n2) FILTER (NOT (u1 > 0 AND u2 > 0)), 0) AS new_items, -COALESCE(SUM(n1) FILTER (NOT (u1 > 0 AND u2 > 0)), 0) AS dropped_items,
       COALESCE(SUM(CAST((u2 - u1) * n1 AS DOUBLE) / u1) FILTER (u1 > 0 AND u2 > 0), 0) AS volume,
       COALESCE(SUM(n2 - CAST(u2 * n1 AS DOUBLE) / u1) FILTER (u1 > 0 AND u2 > 0), 0) AS price
FROM items GROUP BY s_store_id
