"""panelcast: Spark-native demand forecasting and early warning over many time series.

The package turns raw consumption, weather, satellite and holiday feeds into a
regular six-hour panel per zone, audits and repairs it, derives leakage-free
features, backtests forecasters and turns forecasts into bands and peak alerts.
Every step is a ``DataFrame -> DataFrame`` function, so Catalyst plans the whole
chain and the work scales with the number of zones and the length of history.
"""

__version__ = "0.1.0"
