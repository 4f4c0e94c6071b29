-- Net paid, lines and stores per store state and calendar month.
WITH st AS (SELECT DISTINCT s_store_sk, s_state FROM stores WHERE s_store_sk IS NOT NULL)
SELECT s_state, CAST(date_trunc('month', DATE '1970-01-01' + (ss_sold_date_sk - 2440588)) AS DATE) AS month,
       SUM(ss_net_paid) AS net, COUNT(*) AS lines, COUNT(DISTINCT ss_store_sk) AS stores
FROM store_sales JOIN st ON ss_store_sk = s_store_sk
WHERE ss_sold_date_sk IS NOT NULL
GROUP BY 1, 2
