"""Models for adjusted rates, risk, forecasting, tower types, daily anomalies and root-cause analysis of increases.

All sums over rows run as Spark aggregations or MLlib fits. Only coefficients are collected to the driver.
"""
