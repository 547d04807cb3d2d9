"""Training, scoring, explaining and saving regression models."""
