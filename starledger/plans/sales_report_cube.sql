-- Revenue, lines, tickets and customers per place (all, state, store) and period (all, year, month).
WITH dated AS (
  SELECT ss_store_sk, ss_net_paid, ss_ticket_number, ss_customer_sk, DATE '1970-01-01' + (ss_sold_date_sk - 2440588) AS day
  FROM store_sales WHERE ss_sold_date_sk BETWEEN 1721426 AND 5373484),
places AS (
  SELECT DISTINCT s_store_sk, 'state' AS place_level, s_state AS place FROM stores WHERE s_state IS NOT NULL
  UNION SELECT s_store_sk, 'store', s_store_id FROM stores WHERE s_store_id IS NOT NULL),
placed AS (
  SELECT 'all' AS place_level, NULL AS place, * FROM dated
  UNION ALL SELECT place_level, place, dated.* FROM dated JOIN places ON ss_store_sk = s_store_sk),
timed AS (
  SELECT 'all' AS period_level, CAST(NULL AS DATE) AS period_start, * FROM placed
  UNION ALL SELECT 'year', CAST(date_trunc('year', day) AS DATE), * FROM placed
  UNION ALL SELECT 'month', CAST(date_trunc('month', day) AS DATE), * FROM placed)
SELECT place_level, place, period_level, period_start, SUM(ss_net_paid) AS net, COUNT(*) AS lines,
       COUNT(DISTINCT ss_ticket_number) AS tickets, COUNT(DISTINCT ss_customer_sk) AS customers
FROM timed GROUP BY place_level, place, period_level, period_start
