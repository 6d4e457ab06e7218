"""listingscope: Spark-native analytics for vehicle classified listings.

Crawled result pages become a raw sightings log; the log becomes current
listings, a type-2 version history, daily price series and data checks; the
current listings answer search, facet and statistics questions.  Every
operator is a ``DataFrame -> DataFrame`` function planned by Catalyst; the
``plans`` package wires them to stored tables, and ``streaming`` keeps the
stored results up to date as crawls finish.
"""

from listingscope.markets import CARS, MOTORCYCLES, MarketSpec, market_spec

__all__ = ["CARS", "MOTORCYCLES", "MarketSpec", "market_spec"]
