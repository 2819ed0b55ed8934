"""Training, persistence and scoring of predictive maintenance models on Spark."""
