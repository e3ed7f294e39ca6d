"""Graph analytics on the bipartite network of buyers and providers connected by deals."""
