-- Net paid, net profit, margin and loss lines per store.
SELECT ss_store_sk, SUM(ss_net_paid) AS net, SUM(ss_net_profit) AS profit,
       CASE WHEN SUM(ss_net_paid) <> 0 THEN CAST(SUM(ss_net_profit) AS DOUBLE) / CAST(SUM(ss_net_paid) AS DOUBLE) END AS margin,
       COUNT(*) FILTER (WHERE ss_net_profit < 0) AS loss_lines
FROM store_sales
WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL AND ss_net_profit IS NOT NULL
GROUP BY 1
