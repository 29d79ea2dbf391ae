"""Domain-neutral DataFrame operators: scoping, unit mapping, duplicates, related counts, site
expansion, name matching, option folding, cumulative quarters, ordered lists and rule findings."""
