-- Customers by month of first purchase: how many buy in each later month, or still will, and what they spend.
WITH bought AS (
  SELECT ss_customer_sk AS customer, CAST(date_trunc('month', DATE '1970-01-01' + (ss_sold_date_sk - 2440588)) AS DATE) AS month, ss_net_paid
  FROM store_sales WHERE ss_customer_sk IS NOT NULL AND ss_sold_date_sk BETWEEN 1721426 AND 5373484),
cohorts AS (SELECT customer, MIN(month) AS cohort, MAX(month) AS last FROM bought GROUP BY customer)
SELECT cohort, CAST(datediff('month', cohort, month) AS INT) AS months_since,
       (SELECT COUNT(*) FROM cohorts c WHERE c.cohort = cohorts.cohort) AS cohort_size,
       COUNT(DISTINCT customer) AS active,
       (SELECT COUNT(*) FROM cohorts c WHERE c.cohort = cohorts.cohort AND c.last >= bought.month) AS remaining,
       COUNT(DISTINCT customer) / (SELECT COUNT(*) FROM cohorts c WHERE c.cohort = cohorts.cohort) AS retention,
       SUM(ss_net_paid) AS net
FROM bought JOIN cohorts USING (customer)
GROUP BY cohort, month
