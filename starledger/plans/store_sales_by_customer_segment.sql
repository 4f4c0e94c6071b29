-- Customers, lines and net paid per store and RFM shopper segment as of day 2452640.
WITH c AS (
  SELECT ss_customer_sk, CAST(2452640 - MAX(ss_sold_date_sk) AS INTEGER) AS recency,
         COUNT(DISTINCT ss_ticket_number) AS frequency, COALESCE(SUM(ss_net_paid), 0) AS monetary
  FROM store_sales WHERE ss_customer_sk IS NOT NULL AND ss_sold_date_sk <= 2452640 GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM c),
scores AS (
SELECT ss_customer_sk, recency, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency DESC, ss_customer_sk) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency ASC, ss_customer_sk) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary ASC, ss_customer_sk) - 1) / n) AS INTEGER) AS m_score
FROM c, n),
seg AS (
  SELECT ss_customer_sk,
    CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'champions'
         WHEN f_score >= 4 THEN 'loyal'
         WHEN r_score <= 2 AND f_score >= 3 THEN 'at_risk'
         WHEN r_score >= 4 AND f_score <= 2 THEN 'new'
         WHEN r_score <= 2 AND f_score <= 2 THEN 'hibernating'
         ELSE 'other' END AS segment
  FROM scores),
pairs AS (
  SELECT ss_store_sk, ss_customer_sk, COUNT(*) AS lines, SUM(ss_net_paid) AS net FROM store_sales
  WHERE ss_customer_sk IS NOT NULL AND ss_sold_date_sk <= 2452640 AND ss_store_sk IS NOT NULL GROUP BY 1, 2)
SELECT ss_store_sk, segment, COUNT(*) AS customers, SUM(lines) AS lines, CAST(SUM(net) AS DECIMAL(17,2)) AS net
FROM pairs JOIN seg USING (ss_customer_sk)
GROUP BY ss_store_sk, segment
