-- Stores by net paid with cumulative net and share of the total.
WITH t AS (
  SELECT ss_store_sk, SUM(ss_net_paid) AS net FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL GROUP BY 1 HAVING SUM(ss_net_paid) IS NOT NULL),
r AS (
  SELECT ss_store_sk, CAST(row_number() OVER (ORDER BY net DESC, ss_store_sk) AS INTEGER) AS revenue_rank, net,
         CAST(SUM(net) OVER (ORDER BY net DESC, ss_store_sk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS cum_net,
         SUM(net) OVER () AS total
  FROM t)
SELECT ss_store_sk, revenue_rank, net, cum_net,
       CASE WHEN total <> 0 THEN CAST(cum_net AS DOUBLE) / CAST(total AS DOUBLE) END AS cum_share
FROM r
