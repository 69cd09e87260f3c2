"""Training, persistence and scoring for the flu activity, PM2.5 and climate models."""
