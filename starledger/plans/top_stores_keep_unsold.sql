-- Top 10 stores by net paid, every store with a floor space kept, unsold ones at 0.00.
WITH totals AS (
  SELECT ss_store_sk, SUM(ss_net_paid) AS net FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL
  GROUP BY ss_store_sk),
floors AS (
  SELECT s_store_sk, MAX(s_floor_space) AS s_floor_space FROM stores
  WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL GROUP BY s_store_sk)
SELECT f.s_store_sk AS ss_store_sk, COALESCE(t.net, 0.00) AS net, f.s_floor_space
FROM floors f LEFT JOIN totals t ON t.ss_store_sk = f.s_store_sk
ORDER BY net DESC, f.s_floor_space DESC, f.s_store_sk ASC
LIMIT 10
