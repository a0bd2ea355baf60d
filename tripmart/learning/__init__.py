"""Models trained on the fact table: trip prediction, tariff estimation, zone clustering and anomaly detection."""
