"""ratelens: group outcome-rate comparisons on large, messy review exports, built on Spark.

The library reads CSV review exports (quoted multi-line bodies, wrong-width and cut-off
records), validates and bands rows, computes recommendation rates per group, and tests
free-against-bought differences with chi-square statistics, all as lazy DataFrame plans.
"""

__version__ = "0.1.0"
