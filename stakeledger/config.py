"""Chain constants that the ledger takes from its host chain."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ChainParams:
    """Constants of the chain the ledger runs against.

    Money is in base units (``coin`` of them per coin).  Chain time is seconds
    since the chain's own epoch; unix time is ``epoch + chain time``.  A round
    is ``round_size`` consecutive heights.
    """

    epoch: int = 1_650_000_000
    round_size: int = 53
    coin: int = 100_000_000
    # Transaction type codes as (type_group, type).
    legacy_transfer: tuple[int, int] = (1, 0)
    legacy_vote: tuple[int, int] = (1, 3)
    transfer: tuple[int, int] = (1, 6)
    lock: tuple[int, int] = (1, 8)
    claim: tuple[int, int] = (1, 9)
    refund: tuple[int, int] = (1, 10)
    vote: tuple[int, int] = (2, 2)
    # Payment batching: most recipients in one payment transaction.
    batch_limit: int = 256
    # Width in heights of the buckets used to turn height-range joins into
    # equi-joins and to split running balances of busy wallets.
    height_bucket: int = 1024


DEFAULT_PARAMS = ChainParams()
