"""Approximate nearest neighbours by inner product, using greedy search over an NN-descent graph."""
