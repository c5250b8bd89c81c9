"""DataFrame operators that clean market data, build bars and describe price series."""
