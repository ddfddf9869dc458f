"""vaultline: a Data Vault warehouse built from Spark DataFrame jobs.

Landed file deliveries are typed and checked into load tables, historised
into hubs, links and satellites, cut into point-in-time snapshots and
published as a retail sales star schema.  Every step is a plain function
from DataFrames to DataFrames, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
