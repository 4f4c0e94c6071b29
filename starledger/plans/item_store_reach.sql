-- Per item: distinct stores, units and distinct tickets.
SELECT ss_item_sk, COUNT(DISTINCT ss_store_sk) AS stores, SUM(CAST(ss_quantity AS BIGINT)) AS units,
       COUNT(DISTINCT ss_ticket_number) AS tickets
FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_item_sk IS NOT NULL GROUP BY 1
