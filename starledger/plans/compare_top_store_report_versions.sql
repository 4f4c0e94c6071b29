-- Net paid and place of every store and floor space in the three versions of the top-stores report, 2451146..2452268.
WITH lines AS (
  SELECT ss_store_sk, ss_net_paid FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL),
floors AS (
  SELECT s_store_sk, MAX(s_floor_space) AS s_floor_space FROM stores
  WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL GROUP BY s_store_sk),
totals AS (SELECT ss_store_sk, SUM(ss_net_paid) AS net FROM lines WHERE ss_net_paid IS NOT NULL GROUP BY ss_store_sk),
versions AS (
  SELECT 'joined' AS v, ss_store_sk, s_floor_space, SUM(ss_net_paid) AS net
  FROM lines JOIN stores ON ss_store_sk = s_store_sk GROUP BY ss_store_sk, s_floor_space
  UNION ALL
  SELECT 'lookup', ss_store_sk, s_floor_space, net FROM totals JOIN floors ON ss_store_sk = s_store_sk
  UNION ALL
  SELECT 'unsold', s_store_sk, s_floor_space, COALESCE(net, 0) FROM floors LEFT JOIN totals ON ss_store_sk = s_store_sk),
placed AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY v ORDER BY net DESC NULLS LAST, s_floor_space DESC NULLS LAST, ss_store_sk) AS INTEGER) AS p
  FROM versions)
SELECT ss_store_sk, s_floor_space,
       MAX(net) FILTER (v = 'joined') AS joined_net, MAX(net) FILTER (v = 'lookup') AS lookup_net, MAX(net) FILTER (v = 'unsold') AS unsold_net,
       MAX(p) FILTER (v = 'joined') AS joined_position, MAX(p) FILTER (v = 'lookup') AS lookup_position,
       MAX(p) FILTER (v = 'unsold') AS unsold_position, COUNT(net) = 3 AND MIN(net) = MAX(net) AS agree
FROM placed GROUP BY ss_store_sk, s_floor_space
