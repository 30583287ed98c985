-- Active cards per customer.
SELECT customer_id, count(card_id) AS active_cards FROM cards WHERE status = 'ACTIVE' GROUP BY ALL
