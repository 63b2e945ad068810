"""Predictions and estimates. Feature engineering, training and scoring all run in Spark."""
