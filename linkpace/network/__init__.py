"""Distributed graph analysis of the road network using joins and aggregations, without collecting the graph."""
