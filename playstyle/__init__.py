"""Play-style segmentation of ranked players, built on Spark DataFrames and MLlib.

The package reads ladder-crawl documents (one per player and crawl, with the
player's recent games nested inside), selects a ranked cohort of one crawl,
reduces each player's games to performance features, clusters the players with
k-means and scores, compares, stores and reports the result.  Every function is
DataFrame in, DataFrame out, so the steps chain with ``DataFrame.transform``
and Catalyst plans them as one job wherever the semantics allow.
"""

__all__ = ["schema"]
