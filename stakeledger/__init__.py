"""Stake-weighted reward ledger on Spark.

Rebuilds, for every tracked block producer at once, who voted for it with what
balance at each forged block, splits every block reward exactly between
reserves, donees and voters, claws back weight from voters who move funds right
after a block, turns unpaid allocations into payment batches, tracks their
settlement and answers the ledger reports.  Everything is expressed with
DataFrames, Spark SQL and Structured Streaming.
"""

from stakeledger.config import ChainParams

__all__ = ["ChainParams"]
