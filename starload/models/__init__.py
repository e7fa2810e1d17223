"""Models trained on sales history: recommendations, segmentation, forecasting and scoring."""
