"""Training, persistence and scoring for the severity and duration random forests."""
