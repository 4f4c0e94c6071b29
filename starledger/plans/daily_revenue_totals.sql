-- Net paid, tax-inclusive net paid and lines per sale day over 2451146..2452268.
SELECT ss_sold_date_sk, SUM(ss_net_paid) AS net, SUM(ss_net_paid_inc_tax) AS tax_sum, COUNT(*) AS lines
FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 GROUP BY ss_sold_date_sk
