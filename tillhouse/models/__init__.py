"""Forecasting and scoring models. A model with a cutoff trains only on data dated before it."""
