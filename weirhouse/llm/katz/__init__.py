"""An n-gram language model with Katz back-off, fitted on a full corpus and stored in partitioned tables."""
