"""Fitted models and iterative algorithms: classification, forecasting, clustering, PCA and portfolio optimisation."""
