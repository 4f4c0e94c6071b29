-- Units per promotion against the average line of the same items under other promotions, 2451146..2452268.
WITH rows AS (
  SELECT ss_promo_sk, ss_item_sk, ss_quantity, ss_net_profit FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268
    AND ss_promo_sk IS NOT NULL AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL),
expected AS (
  SELECT p.ss_item_sk, p.ss_promo_sk, AVG(r.ss_quantity) AS per_line
  FROM (SELECT DISTINCT ss_item_sk, ss_promo_sk FROM rows) p
  JOIN rows r ON r.ss_item_sk = p.ss_item_sk AND r.ss_promo_sk <> p.ss_promo_sk
  GROUP BY p.ss_item_sk, p.ss_promo_sk)
SELECT ss_promo_sk, COUNT(*) AS lines, SUM(ss_quantity) AS units, SUM(per_line) AS expected_units,
       CASE WHEN SUM(per_line) <> 0 THEN SUM(ss_quantity) / SUM(per_line) END AS ratio, SUM(ss_net_profit) AS profit
FROM rows JOIN expected USING (ss_item_sk, ss_promo_sk)
GROUP BY ss_promo_sk
