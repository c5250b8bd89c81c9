"""Price forecasting models. All symbols and windows are fitted and forecast in one Spark job."""
