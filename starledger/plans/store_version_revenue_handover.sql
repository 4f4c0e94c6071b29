-- Net paid 28 days before and after each change of store record version.
WITH v AS (
  SELECT DISTINCT s_store_id, s_store_sk, s_rec_start_date FROM stores
  WHERE s_store_id IS NOT NULL AND s_store_sk IS NOT NULL AND s_rec_start_date IS NOT NULL),
c AS (
  SELECT s_store_id, s_rec_start_date AS change_date, old_store_sk, s_store_sk AS new_store_sk FROM (
    SELECT *, lag(s_store_sk) OVER (PARTITION BY s_store_id ORDER BY s_rec_start_date, s_store_sk) AS old_store_sk FROM v)
  WHERE old_store_sk IS NOT NULL AND old_store_sk <> s_store_sk),
d AS (
  SELECT ss_store_sk, DATE '1970-01-01' + (ss_sold_date_sk - 2440588) AS day, SUM(ss_net_paid) AS net
  FROM store_sales WHERE ss_sold_date_sk IS NOT NULL AND ss_store_sk IS NOT NULL GROUP BY 1, 2),
b AS (
  SELECT c.s_store_id, c.change_date, SUM(d.net) AS net_before FROM c JOIN d
    ON d.ss_store_sk = c.old_store_sk AND d.day >= c.change_date - INTERVAL 28 DAY AND d.day < c.change_date
  GROUP BY 1, 2),
a AS (
  SELECT c.s_store_id, c.change_date, SUM(d.net) AS net_after FROM c JOIN d
    ON d.ss_store_sk = c.new_store_sk AND d.day >= c.change_date AND d.day < c.change_date + INTERVAL 28 DAY
  GROUP BY 1, 2)
SELECT c.s_store_id, c.change_date, c.old_store_sk, c.new_store_sk, b.net_before, a.net_after,
       CASE WHEN b.net_before <> 0 THEN CAST(a.net_after AS DOUBLE) / CAST(b.net_before AS DOUBLE) END AS change_ratio
FROM c LEFT JOIN b USING (s_store_id, change_date) LEFT JOIN a USING (s_store_id, change_date)
