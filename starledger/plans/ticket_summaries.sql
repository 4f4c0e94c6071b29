-- One summary row per ticket.
SELECT ss_ticket_number, MIN(ss_sold_date_sk) AS sold_date_sk, MIN(ss_store_sk) AS store_sk, COUNT(*) AS lines,
       COUNT(DISTINCT ss_item_sk) AS items, SUM(CAST(ss_quantity AS BIGINT)) AS units, SUM(ss_net_paid) AS net
FROM store_sales WHERE ss_ticket_number IS NOT NULL GROUP BY ss_ticket_number
