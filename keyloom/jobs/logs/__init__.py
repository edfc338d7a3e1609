"""Rebalance analysis over the logs of a fleet of consumers.

A *run* is the log of one process, in which the members of a consumer group start sequentially.
Each start triggers a rebalance: partitions are revoked and reassigned, and consumption resumes
once their position is set. Events are ordered by line number because timestamps may tie, and
durations use elapsed milliseconds because local clocks may jump.
"""
