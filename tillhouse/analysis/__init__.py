"""Exploratory statistics: counts, label encoding, correlations, quantiles, segmentation and PCA."""
