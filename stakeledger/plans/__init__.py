"""Sharing plans: the time-varying rules that split a block's reward."""
