-- Exact median and 90th percentile (value at position ceil(p n)) of ticket value per store.
WITH t AS (
  SELECT ss_store_sk, ss_ticket_number, SUM(ss_net_paid) AS value FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL GROUP BY 1, 2 HAVING SUM(ss_net_paid) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ss_store_sk ORDER BY value) AS pos,
             COUNT(*) OVER (PARTITION BY ss_store_sk) AS n FROM t)
SELECT ss_store_sk, MAX(n) AS tickets,
       MAX(value) FILTER (WHERE pos = ceil(0.5 * n)) AS p50,
       MAX(value) FILTER (WHERE pos = ceil(0.9 * n)) AS p90
FROM r GROUP BY ss_store_sk
