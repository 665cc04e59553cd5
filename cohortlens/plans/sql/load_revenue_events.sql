SELECT customer_id, month, mrr, loaded_at FROM events
