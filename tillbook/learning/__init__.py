"""ML models of order history: repeat purchases, spend, demand, recommendations and anomalies."""
