-- Net paid per business store id over all its record versions.
WITH ids AS (SELECT DISTINCT s_store_sk, s_store_id FROM stores WHERE s_store_sk IS NOT NULL AND s_store_id IS NOT NULL)
SELECT s_store_id, SUM(ss_net_paid) AS net, COUNT(*) AS lines, COUNT(DISTINCT ss_store_sk) AS versions_sold
FROM store_sales JOIN ids ON ss_store_sk = s_store_sk
WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268
GROUP BY s_store_id
