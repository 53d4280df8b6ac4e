"""Predictive and explanatory models.

Predictions are evaluated on the most recent time period, which is held out from training.
"""
