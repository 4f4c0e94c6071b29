-- Net paid, sale days and average daily net paid per store and weekday.
SELECT ss_store_sk, dayname(DATE '1970-01-01' + (ss_sold_date_sk - 2440588)) AS weekday,
       SUM(ss_net_paid) AS net, COUNT(DISTINCT ss_sold_date_sk) AS days,
       CAST(SUM(ss_net_paid) AS DOUBLE) / COUNT(DISTINCT ss_sold_date_sk) AS avg_daily_net
FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL
GROUP BY 1, 2
