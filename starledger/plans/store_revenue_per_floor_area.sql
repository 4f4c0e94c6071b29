-- Net paid per unit of floor space per store, ranked by density.
WITH t AS (
  SELECT ss_store_sk, SUM(ss_net_paid) AS net FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL GROUP BY 1),
f AS (
  SELECT s_store_sk, MAX(s_floor_space) AS s_floor_space FROM stores
  WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL GROUP BY 1),
j AS (
  SELECT t.ss_store_sk, t.net, f.s_floor_space, CAST(t.net AS DOUBLE) / f.s_floor_space AS density
  FROM t JOIN f ON t.ss_store_sk = f.s_store_sk WHERE f.s_floor_space <> 0)
SELECT *, CAST(row_number() OVER (ORDER BY density DESC NULLS LAST, ss_store_sk) AS INTEGER) AS density_rank FROM j
