"""Intermediate results and incrementally updated tables on the cluster's shared file system."""
