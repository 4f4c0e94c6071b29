-- Sale lines in range with the attributes of each store row of their key.
SELECT ss_sold_date_sk, ss_ticket_number, ss_item_sk, ss_store_sk, ss_quantity, ss_net_paid,
       s_store_id, s_store_name, s_floor_space, s_state
FROM store_sales JOIN stores ON ss_store_sk = s_store_sk
WHERE ss_sold_date_sk BETWEEN 2451146 AND 2452268
