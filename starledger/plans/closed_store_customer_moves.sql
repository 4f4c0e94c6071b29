-- Customers of a closed store, and where they bought in the year up to its closing day and in the year after.
WITH ids AS (SELECT DISTINCT s_store_sk, s_store_id FROM stores WHERE s_store_sk IS NOT NULL AND s_store_id IS NOT NULL),
closings AS (SELECT s_store_id AS closed_store_id, MAX(s_closed_date_sk) AS closing FROM stores
             WHERE s_store_id IS NOT NULL AND s_closed_date_sk IS NOT NULL GROUP BY s_store_id),
sold AS (SELECT ss_customer_sk AS customer, s_store_id, ss_sold_date_sk AS day, COALESCE(ss_net_paid, 0) AS net
         FROM store_sales JOIN ids ON ss_store_sk = s_store_sk WHERE ss_customer_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL),
theirs AS (SELECT DISTINCT closed_store_id, closing, customer FROM sold JOIN closings ON s_store_id = closed_store_id
           WHERE day BETWEEN closing - 364 AND closing)
SELECT closed_store_id, s_store_id,
       COUNT(DISTINCT customer) FILTER (day <= closing) AS customers_before, COUNT(DISTINCT customer) FILTER (day > closing) AS customers_after,
       COALESCE(SUM(net) FILTER (day <= closing), 0) AS net_before, COALESCE(SUM(net) FILTER (day > closing), 0) AS net_after
FROM theirs JOIN sold USING (customer)
WHERE day BETWEEN closing - 364 AND closing + 365
GROUP BY closed_store_id, s_store_id
