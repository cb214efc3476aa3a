"""Per-product models of price and weather: regression, segmentation and PCA projection."""
