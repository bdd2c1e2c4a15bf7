"""claimwise: vehicle-insurance policy and claims analytics as Spark jobs.

The library prices policies, scores their risk, totals each customer's claims
across branch exports, moves raw records through message topics and loads
results into serving tables. Every step is a DataFrame transformation built
from Spark's own expressions, so Catalyst plans it and the cluster scales it.
"""

__version__ = "0.1.0"
