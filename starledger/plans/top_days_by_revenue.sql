-- The 10 days with the highest tax-inclusive net paid over 2451392..2451894.
SELECT 'ss_sold_date_sk_' || CAST(ss_sold_date_sk AS VARCHAR) AS day, SUM(ss_net_paid_inc_tax) AS tax_sum
FROM store_sales
WHERE ss_sold_date_sk BETWEEN 2451392 AND 2451894
GROUP BY ss_sold_date_sk
ORDER BY tax_sum DESC NULLS LAST, ss_sold_date_sk ASC
LIMIT 10
