"""DataFrame operators: header de-duplication, prepared legs, per-ticket measures, rules,
first-per-group selection, outcome-feed merging, numbering and connected components."""
