"""Forecasting, risk scoring and segmentation models trained on payment history."""
