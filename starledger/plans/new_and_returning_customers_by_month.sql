-- First-time and returning shoppers per calendar month and their net paid.
WITH s AS (
  SELECT ss_customer_sk, CAST(date_trunc('month', DATE '1970-01-01' + (ss_sold_date_sk - 2440588)) AS DATE) AS month, ss_net_paid
  FROM store_sales WHERE ss_customer_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL),
f AS (SELECT ss_customer_sk, MIN(month) AS first_month FROM s GROUP BY 1)
SELECT month,
  COUNT(DISTINCT s.ss_customer_sk) FILTER (WHERE month = first_month) AS new_customers,
  COUNT(DISTINCT s.ss_customer_sk) FILTER (WHERE month > first_month) AS returning_customers,
  SUM(ss_net_paid) FILTER (WHERE month = first_month) AS net_new,
  SUM(ss_net_paid) FILTER (WHERE month > first_month) AS net_returning
FROM s JOIN f USING (ss_customer_sk) GROUP BY month
