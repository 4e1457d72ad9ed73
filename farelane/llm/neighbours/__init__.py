"""Approximate nearest neighbour search by inner product, using a permutation index (Amato and Savino, 2008).

Each vector is represented by an ordered list of its nearest pivots and stored in the inverted files of the first
few. A query is routed only to the files of its own nearest pivots. Postings in those files are ranked by Spearman's
footrule distance between the two pivot orders, and the top candidates are reranked by exact inner product.
"""
