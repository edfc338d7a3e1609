"""Jobs that produce, consume, re-key and clean topic records."""
