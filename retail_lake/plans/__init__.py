"""Jobs: the flows that chain operators over the lake's tables."""
