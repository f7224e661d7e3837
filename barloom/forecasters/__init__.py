"""Forecasting models with a common interface to train on bars, save, load and predict over a horizon."""
