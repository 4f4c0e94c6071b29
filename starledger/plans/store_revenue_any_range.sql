-- Net paid and lines per store in each of the reports' ranges, summed from the sales.
SELECT first_day, last_day, ss_store_sk, SUM(ss_net_paid) AS net, COUNT(*) AS lines
FROM store_sales JOIN (VALUES (2451146, 2452268), (2451392, 2451894), (2450815, 2452815), (2450815, 2452315)) r(first_day, last_day)
  ON ss_sold_date_sk BETWEEN first_day AND last_day
GROUP BY first_day, last_day, ss_store_sk
