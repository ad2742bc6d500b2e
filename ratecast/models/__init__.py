"""Forecasting models and the predictor that trains, ranks and ensembles them."""
