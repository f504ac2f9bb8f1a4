"""Forecasting, recommendation and scoring models, trained on orders by distributed aggregation."""
