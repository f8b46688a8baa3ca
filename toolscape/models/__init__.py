"""Statistical models of the catalogue: trends, segmentation and model-based imputation."""
