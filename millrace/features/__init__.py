"""Feature engineering, feature storage and model training."""
