"""runout: stock-out forecasting on Spark.

Given daily sales histories, item attributes and stock levels, the package
profiles the data, builds per-product and per-category time-series features,
derives training labels from cumulative demand and estimates, for every stock
request, the probability that the stock runs out on each of the next 30 days.
Forecasts can be blended, tuned and backtested with the Ranked Probability
Score.  Every step is a DataFrame transformation executed by Spark.
"""

__version__ = "0.1.0"
