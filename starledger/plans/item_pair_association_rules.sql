-- Rules a => b with pair support >= 3 and confidence >= 0.1, with lift.
WITH b AS (SELECT DISTINCT ss_ticket_number AS t, ss_item_sk AS i FROM store_sales
           WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL),
n AS (SELECT COUNT(DISTINCT t) AS n FROM b),
si AS (SELECT i, COUNT(*) AS sup FROM b GROUP BY i),
p AS (SELECT x.i AS a, y.i AS c, COUNT(*) AS support FROM b x JOIN b y ON x.t = y.t AND x.i <> y.i
      GROUP BY 1, 2 HAVING COUNT(*) >= 3)
SELECT p.a AS antecedent, p.c AS consequent, p.support,
       CAST(p.support AS DOUBLE) / sa.sup AS confidence,
       (CAST(p.support AS DOUBLE) / sa.sup) / (CAST(sc.sup AS DOUBLE) / n.n) AS lift
FROM p JOIN si sa ON p.a = sa.i JOIN si sc ON p.c = sc.i, n
WHERE CAST(p.support AS DOUBLE) / sa.sup >= 0.1
