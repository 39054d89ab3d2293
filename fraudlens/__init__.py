"""fraudlens: fraud analytics on Spark DataFrames.

Integrity checks, tiered high-amount alerts raised once per transaction,
flagged-activity reports, a customer -> device -> transaction -> alert graph
and seeded synthetic data, all as DataFrame and Spark SQL jobs.
"""

__version__ = "0.1.0"
