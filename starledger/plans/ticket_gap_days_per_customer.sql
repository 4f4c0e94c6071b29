-- Median and longest gap in days between a customer's shopping days, and days since the last one.
WITH d AS (
  SELECT DISTINCT ss_customer_sk, ss_sold_date_sk FROM store_sales
  WHERE ss_customer_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL AND ss_sold_date_sk <= 2452640),
g AS (
  SELECT ss_customer_sk, ss_sold_date_sk,
         ss_sold_date_sk - lag(ss_sold_date_sk) OVER (PARTITION BY ss_customer_sk ORDER BY ss_sold_date_sk) AS gap
  FROM d)
SELECT ss_customer_sk, COUNT(*) AS active_days, median(gap) AS median_gap_days,
       CAST(MAX(gap) AS INTEGER) AS max_gap_days, CAST(2452640 - MAX(ss_sold_date_sk) AS INTEGER) AS days_since_last
FROM g GROUP BY ss_customer_sk HAVING COUNT(*) >= 2
