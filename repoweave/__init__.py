"""Analytics on weighted collaboration graphs of code repositories and developers.

This module exports the most commonly used API. Reports and graph algorithms are in ``repoweave.operators``,
models in ``repoweave.learning``, streaming jobs in ``repoweave.streaming``, and built-in jobs that run on
a data directory in ``repoweave.plans``.
"""

from repoweave.model import Graph
from repoweave.operators.lookups import out_edges_to, vertex_lookup
from repoweave.operators.named_graphs import NamedGraph
from repoweave.operators.networks import (
    collaborator_network,
    developer_network,
    network_json,
    network_nest,
    repo_network,
)
from repoweave.operators.pagerank import weighted_pagerank
from repoweave.operators.status import graph_status, network_sizes
from repoweave.operators.store import NetworkStore
from repoweave.session import build_session
from repoweave.sources.graphs import (
    open_graph,
    publish_graph,
    read_catalog_graph,
    read_checked_graph,
    read_graph,
)

__all__ = [
    "Graph",
    "NamedGraph",
    "NetworkStore",
    "build_session",
    "collaborator_network",
    "developer_network",
    "graph_status",
    "network_json",
    "network_nest",
    "network_sizes",
    "open_graph",
    "out_edges_to",
    "publish_graph",
    "read_catalog_graph",
    "read_checked_graph",
    "read_graph",
    "repo_network",
    "vertex_lookup",
]
