"""DataFrame transforms over sites, messages and keyed tables."""
