"""Forecasting and scoring models for spans and conversations."""
