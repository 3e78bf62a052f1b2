"""Models trained on order data: risk scoring, imputation, segmentation, recommendations and forecasting."""
