"""Labels and coordinates from a knowledge graph of (subject, predicate, object) triples."""
