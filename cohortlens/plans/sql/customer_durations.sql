SELECT customer_id, acquisition_channel, duration, event_observed FROM durations
