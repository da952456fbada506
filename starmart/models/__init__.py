"""Models for outcome prediction, experience imputation, segmentation, recommendations and demand forecasting."""
