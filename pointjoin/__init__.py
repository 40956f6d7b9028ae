"""Exact distance joins of two-dimensional point tables on Spark.

Given point tables A and B and a radius eps, the library finds every pair
(a, b) with (a.x - b.x)^2 + (a.y - b.y)^2 <= eps^2 without a cross product:
each A point gets one cell, each B point is copied to every cell within eps,
and the two sides meet in an equi-join on the cell.  Cells come either from
an equal-width grid over both tables' joint box or from median splits of the
more compact table (k-d cells).  Around the join sit the table jobs a point
archive needs: ingest of raw point files, cleaning and de-duplication,
per-layer statistics, rectangle queries, synthetic point generators and
streaming variants of the same work.
"""

from pointjoin.operators.join import distance_join, count_pairs

__all__ = ["distance_join", "count_pairs"]
