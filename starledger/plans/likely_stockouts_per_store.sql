-- Gaps of more than 4 usual gaps between two sale days of an item in a business store, for items sold on 10 days or more.
WITH sold AS (
  SELECT DISTINCT s_store_id, ss_item_sk, ss_sold_date_sk
  FROM store_sales JOIN stores ON ss_store_sk = s_store_sk
  WHERE ss_item_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL AND s_store_id IS NOT NULL),
pairs AS (
  SELECT s_store_id, ss_item_sk, COUNT(*) AS days, MAX(ss_sold_date_sk) - MIN(ss_sold_date_sk) AS span
  FROM sold GROUP BY s_store_id, ss_item_sk HAVING COUNT(*) >= 10),
steps AS (
  SELECT *, lead(ss_sold_date_sk) OVER (PARTITION BY s_store_id, ss_item_sk ORDER BY ss_sold_date_sk) AS next_sold FROM sold)
SELECT s_store_id, ss_item_sk, ss_sold_date_sk AS last_sold, next_sold, next_sold - ss_sold_date_sk AS gap_days,
       CAST(span AS DOUBLE) / (days - 1) AS usual_gap
FROM steps JOIN pairs USING (s_store_id, ss_item_sk)
WHERE (next_sold - ss_sold_date_sk) * (days - 1) > 4 * span
