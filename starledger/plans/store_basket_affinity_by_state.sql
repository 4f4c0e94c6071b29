-- Item pairs on 2 baskets and one in 1000 of a state at least, with their share there and over all baskets.
WITH bought AS (
  SELECT DISTINCT ss_ticket_number AS t, ss_item_sk AS i, ss_store_sk FROM store_sales
  WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268 AND ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL),
by_state AS (
  SELECT DISTINCT s_state, t, i FROM bought JOIN stores ON ss_store_sk = s_store_sk WHERE s_state IS NOT NULL),
baskets AS (SELECT s_state, COUNT(DISTINCT t) AS baskets FROM by_state GROUP BY s_state),
pairs AS (
  SELECT a.s_state, a.i AS item_a, b.i AS item_b, COUNT(*) AS support
  FROM by_state a JOIN by_state b ON a.s_state = b.s_state AND a.t = b.t AND a.i < b.i GROUP BY ALL),
everywhere AS (SELECT DISTINCT t, i FROM bought),
overall AS (
  SELECT a.i AS item_a, b.i AS item_b, COUNT(*) AS together
  FROM everywhere a JOIN everywhere b ON a.t = b.t AND a.i < b.i GROUP BY ALL)
SELECT s_state, item_a, item_b, support, baskets, support / baskets AS share,
       together / (SELECT COUNT(DISTINCT t) FROM everywhere) AS overall_share
FROM pairs JOIN baskets USING (s_state) JOIN overall USING (item_a, item_b)
WHERE support >= 2 AND 1000 * support >= baskets
