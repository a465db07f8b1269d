"""Models trained on silver: risk prediction without the upstream score, sender segmentation and anomaly detection."""
