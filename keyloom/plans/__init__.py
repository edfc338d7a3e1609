"""Query plan building blocks that keep operators parallel under data skew."""
