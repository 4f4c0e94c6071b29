-- Recency, frequency and monetary quintile scores per customer as of day 2452640.
WITH c AS (
  SELECT ss_customer_sk, CAST(2452640 - MAX(ss_sold_date_sk) AS INTEGER) AS recency,
         COUNT(DISTINCT ss_ticket_number) AS frequency, COALESCE(SUM(ss_net_paid), 0) AS monetary
  FROM store_sales WHERE ss_customer_sk IS NOT NULL AND ss_sold_date_sk <= 2452640 GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM c)
SELECT ss_customer_sk, recency, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency DESC, ss_customer_sk) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency ASC, ss_customer_sk) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary ASC, ss_customer_sk) - 1) / n) AS INTEGER) AS m_score
FROM c, n
