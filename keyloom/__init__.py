"""Keyloom: counts, indexes, joins and audits over keyed event streams, built on PySpark."""

__version__ = "0.1.0"
