SELECT * FROM resent_events QUALIFY delivery = max(delivery) OVER (PARTITION BY date)
