-- Per store: total units and its 3 least-sold (units, item) pairs.
WITH u AS (
  SELECT ss_store_sk, ss_item_sk, SUM(CAST(ss_quantity AS BIGINT)) AS units FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ss_store_sk ORDER BY units, ss_item_sk) AS rn FROM u)
SELECT ss_store_sk, SUM(units) AS total,
       list({'units': units, 'item': ss_item_sk} ORDER BY units, ss_item_sk) FILTER (WHERE rn <= 3) AS smallest
FROM r GROUP BY ss_store_sk
