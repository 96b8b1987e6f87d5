"""DataFrame-to-DataFrame operators: constraints, identity, de-duplication, trees, clusters."""
