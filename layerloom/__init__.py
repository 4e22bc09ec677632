"""Train, score and inspect feed-forward sigmoid networks on Spark DataFrames."""

from layerloom.batches import FEATURES, PIXELS, TARGET, VEC, VectorColumn
from layerloom.network import Network

__all__ = ["FEATURES", "PIXELS", "TARGET", "VEC", "Network", "VectorColumn"]
