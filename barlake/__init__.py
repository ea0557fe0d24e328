"""barlake: a Spark-native lake for daily market bars.

Bars (open, high, low, close, volume per ticker and day) land as raw text
records, are typed into bronze, merged into an insert-only silver history and
enriched into gold with moving averages, returns, volatility and the Relative
Strength Index.  Every step is a DataFrame transformation over all tickers at
once; Spark SQL serves the gold table.
"""

__all__ = ["schemas"]
