-- Items linked by pairs on at least 3 baskets, grouped into connected components.
WITH RECURSIVE b AS (SELECT DISTINCT ss_ticket_number AS t, ss_item_sk AS i FROM store_sales
           WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL),
e AS (SELECT x.i AS a, y.i AS c FROM b x JOIN b y ON x.t = y.t AND x.i <> y.i GROUP BY 1, 2 HAVING COUNT(*) >= 3),
reach(v, r) USING KEY (v, r) AS (
  SELECT a, a FROM e
  UNION
  SELECT reach.v, e.c FROM reach JOIN e ON reach.r = e.a),
comp AS (SELECT v, MIN(r) AS component FROM reach GROUP BY v)
SELECT v AS ss_item_sk, component, COUNT(*) OVER (PARTITION BY component) AS component_size FROM comp
