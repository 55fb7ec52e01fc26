"""Classifiers that predict destination probabilities for each user, and their hyperparameter tuning."""
