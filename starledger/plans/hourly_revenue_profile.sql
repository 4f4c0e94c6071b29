-- Net paid and lines per store and hour of day.
SELECT ss_store_sk, CAST(floor(ss_sold_time_sk / 3600) AS INTEGER) AS hour, SUM(ss_net_paid) AS net, COUNT(*) AS lines
FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL AND ss_sold_time_sk IS NOT NULL
GROUP BY 1, 2
