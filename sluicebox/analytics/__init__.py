"""Gold-layer reports and predictive models of user behavior."""
