"""Operators that prepare text for training language models, each run as a Spark job."""
