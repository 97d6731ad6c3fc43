"""Structured Streaming jobs over the node's event feed.

``events`` folds the feed into the canonical chain, ``ledger_stream`` keeps the
stored ledger current (new blocks, reverts and anti-bot revisions), and
``pay_runs`` bills closed pay periods by event time and watches payouts settle.
"""
