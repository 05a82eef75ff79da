"""ML models trained on dealership data: regression, segmentation, forecasting and ranking."""
