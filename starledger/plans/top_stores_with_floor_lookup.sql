-- Top 10 stores by net paid with the largest non-NULL floor space of each key.
WITH totals AS (
  SELECT ss_store_sk, SUM(ss_net_paid) AS net FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
  GROUP BY ss_store_sk),
floors AS (
  SELECT s_store_sk, MAX(s_floor_space) AS s_floor_space FROM stores
  WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL GROUP BY s_store_sk)
SELECT t.ss_store_sk, f.s_floor_space, t.net
FROM totals t JOIN floors f ON t.ss_store_sk = f.s_store_sk
ORDER BY t.net DESC, f.s_floor_space DESC, t.ss_store_sk ASC
LIMIT 10
