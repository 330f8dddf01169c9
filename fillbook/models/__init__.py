"""Models for clustering, classification and anomaly scoring."""
