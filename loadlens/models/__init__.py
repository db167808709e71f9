"""Supervised models. Each pass over the data is shared by all folds, resamples and hyperparameter settings."""
