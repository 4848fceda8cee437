"""DataFrame -> DataFrame operators; compose them with ``DataFrame.transform``.

Operators never collect or cache; parameters (brands, hour ranges, price
edges, grain) are plain arguments.
"""
