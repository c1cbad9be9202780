"""Incremental table updates from incoming expression shards, using the same operators as the batch jobs."""
