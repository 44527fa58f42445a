"""Connected components, PageRank and shortest paths on (source, target) edge DataFrames.

Each iteration uses joins and partial aggregations, so high-degree nodes do not cause skew. All
algorithms run to convergence with no iteration limit.
"""

from rideflow.operators.graphs.components import connected_components
from rideflow.operators.graphs.paths import shortest_paths
from rideflow.operators.graphs.ranks import page_rank

__all__ = ["connected_components", "page_rank", "shortest_paths"]
