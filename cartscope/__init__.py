"""cartscope: cart-abandonment analytics on Spark.

The library turns a log of shopper actions (view, cart, remove_from_cart,
purchase) into conversion funnels and cohort tables that label every carted
item as purchased (A), left in the cart (B) or removed (C), compares those
cohorts by price, time of day, brand and category, and tests whether the
differences are significant.

Layout:

* ``functions``  - Column helpers (hour ranges, price bands, brand cleanup, ratios).
* ``sources``    - table readers and writers, the raw CSV feed parser.
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, cohorts,
  funnels, brands, timing, pricing, statistics, models).
* ``plans``      - named jobs that read the shop tables from a folder and return
  one result DataFrame each.
* ``streaming``  - Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
