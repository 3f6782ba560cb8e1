"""Reusable DataFrame operators: ranking, histograms and density curves, graph traversal."""
