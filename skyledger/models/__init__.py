"""Models trained on ticket sales. Tickets are pre-aggregated in Spark, so model size is independent of their count."""
