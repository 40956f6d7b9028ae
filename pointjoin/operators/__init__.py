"""Table operators: cleaning, statistics, binning, k-d cells, joins, generators."""
