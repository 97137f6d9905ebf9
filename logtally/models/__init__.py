"""ML jobs for logs: classification, forecasting, clustering, template mining and anomaly detection."""
