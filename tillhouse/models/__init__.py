"""Models built on the star schema using MLlib and aggregations: segmentation, recommendations, demand and churn."""
