-- Lowest-revenue stores over 2451146..2452268, k = 10.
SELECT 'ss_store_sk_' || CAST(ss_store_sk AS VARCHAR) AS store, SUM(ss_net_paid) AS net
FROM store_sales
WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL
GROUP BY ss_store_sk
ORDER BY net ASC NULLS FIRST, ss_store_sk ASC
LIMIT 10
