"""Models trained on the sales data: segmentation, forecasting, risk scoring and recommendations."""
