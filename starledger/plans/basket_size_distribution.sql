-- Tickets per number of distinct items over 2451146..2452268.
WITH t AS (
  SELECT ss_ticket_number, COUNT(DISTINCT ss_item_sk) AS basket_items, SUM(ss_net_paid) AS net
  FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_ticket_number IS NOT NULL GROUP BY 1)
SELECT basket_items, COUNT(*) AS tickets, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share,
       AVG(CAST(net AS DOUBLE)) AS avg_net
FROM t GROUP BY basket_items
