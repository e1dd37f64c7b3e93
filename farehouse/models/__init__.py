"""Models trained on trip data: tariffs, durations, tips, demand, anomalies and shifts."""
