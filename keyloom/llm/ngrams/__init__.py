"""N-gram language models on Spark: distributed counting, sharded storage and lookups."""
