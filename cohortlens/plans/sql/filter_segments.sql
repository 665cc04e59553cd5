SELECT * FROM panel WHERE acquisition_channel IN ('paid_search', 'paid_social')
