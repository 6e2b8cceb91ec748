"""Models trained on the star schema for segmentation, recommendation, forecasting and imputation."""
