"""Models trained on the reviews: ratings, recommendations, text, segmentation and forecasting."""
