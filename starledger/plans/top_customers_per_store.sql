-- The 10 best-paying customers of each store.
WITH p AS (
  SELECT ss_store_sk, ss_customer_sk, SUM(ss_net_paid) AS net FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL AND ss_customer_sk IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY ss_store_sk ORDER BY net DESC, ss_customer_sk) AS INTEGER) AS customer_rank
      FROM p WHERE net IS NOT NULL)
SELECT * FROM r WHERE customer_rank <= 10
