-- Item pairs on at least 3 baskets (distinct items per ticket) over 2451146..2452268.
WITH b AS (SELECT DISTINCT ss_ticket_number AS t, ss_item_sk AS i FROM store_sales
           WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL)
SELECT x.i AS item_a, y.i AS item_b, COUNT(*) AS support
FROM b x JOIN b y ON x.t = y.t AND x.i < y.i
GROUP BY 1, 2 HAVING COUNT(*) >= 3
