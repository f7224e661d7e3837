"""Per-series models (linear, ARIMA, boosted trees) and their backtests."""
