-- Store keys in sales without a store row.
SELECT ss_store_sk, COUNT(*) AS lines, SUM(ss_net_paid) AS net, MIN(ss_sold_date_sk) AS first_day,
       MAX(ss_sold_date_sk) AS last_day
FROM store_sales
WHERE ss_store_sk IS NOT NULL AND ss_store_sk NOT IN (SELECT s_store_sk FROM stores WHERE s_store_sk IS NOT NULL)
GROUP BY ss_store_sk
