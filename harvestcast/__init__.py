"""harvestcast: weekly market-price panels and forecasts as Spark jobs.

Quotes from a survey board (scraped web tables) and a trade network are
cleaned, turned into weekly per-market panels, gap-filled, profiled,
reconciled across sources, featurised and forecast.  Every step is a
DataFrame -> DataFrame function; the jobs in ``harvestcast.plans`` wire them
to stored tables.
"""

__all__ = ["session"]
