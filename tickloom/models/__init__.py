"""Statistical models fitted on Spark: price direction, volatility and liquidity regimes."""
