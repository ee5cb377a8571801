"""End-to-end jobs. Each takes input and output directories and passes results on as persisted tables and models."""
