"""Reports on the star schema: turnover, trends, rankings, concentration, tariffs and forecasts."""
