"""offerlens: competitive price analytics for broadband offers on Spark.

Captured pages, plan API payloads and raw offer observations are turned into a
clean offer table, a current-plan catalog, tier comparisons, price histories
and change alerts, all as DataFrame jobs.
"""

__version__ = "0.1.0"
