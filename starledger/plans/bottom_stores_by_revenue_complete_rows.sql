-- Lowest-revenue stores, rows missing date, store or net paid ignored first.
SELECT 'ss_store_sk_' || CAST(ss_store_sk AS VARCHAR) AS store, SUM(ss_net_paid) AS net
FROM store_sales
WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268
  AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
GROUP BY ss_store_sk
ORDER BY net ASC, ss_store_sk ASC
LIMIT 10
