"""Distributed model fitting, cross-validation and hyperparameter search."""
