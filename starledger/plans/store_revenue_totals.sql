-- Net paid and lines per store over 2451146..2452268, NULL store a row of its own.
SELECT ss_store_sk, SUM(ss_net_paid) AS net, COUNT(*) AS lines
FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 GROUP BY ss_store_sk
