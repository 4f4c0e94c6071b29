-- Coupon lines, amount and rate per store.
SELECT ss_store_sk, COUNT(*) AS lines, COUNT(*) FILTER (WHERE ss_coupon_amt > 0) AS coupon_lines,
       SUM(ss_coupon_amt) AS coupon_total,
       CAST(COUNT(*) FILTER (WHERE ss_coupon_amt > 0) AS DOUBLE) / COUNT(*) AS coupon_rate
FROM store_sales WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_store_sk IS NOT NULL AND ss_coupon_amt IS NOT NULL
GROUP BY 1
