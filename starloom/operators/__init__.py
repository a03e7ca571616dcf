"""Domain-neutral DataFrame operators: conformance, keys, quality, dimensions, history, facts, OLAP."""
