"""Model training, comparison, registration and scoring."""
