-- Net paid, tax-inclusive net paid and units per store and calendar month.
SELECT ss_store_sk, CAST(date_trunc('month', DATE '1970-01-01' + (ss_sold_date_sk - 2440588)) AS DATE) AS month,
       SUM(ss_net_paid) AS net, SUM(ss_net_paid_inc_tax) AS tax_sum, SUM(CAST(ss_quantity AS BIGINT)) AS units
FROM store_sales WHERE ss_sold_date_sk IS NOT NULL AND ss_store_sk IS NOT NULL
GROUP BY 1, 2
