"""Feature tables for training and scoring the forecast models."""
