"""coverlens: catalog coverage analytics on Spark.

Extract marketplace listings from saved result pages, classify their titles
in batches through a rate-limited service, and measure which combinations
of a target catalog have no listings, as composable DataFrame operators.
"""

__version__ = "0.1.0"
