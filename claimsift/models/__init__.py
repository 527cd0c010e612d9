"""Training, persistence and scoring for the anomaly model: peer clusters and isolation forests."""
